"""The conversion model: its inputs, training, evaluation and experiments."""

"""DataFrame operators. None of them modifies its input or writes an output."""

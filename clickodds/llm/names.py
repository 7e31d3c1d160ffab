"""Reference data on person names for the PII operator."""

FEMALE, MALE = "female", "male"
LATIN = "LATIN"
CYRILLIC = "CYRILLIC"
GREEK = "GREEK"

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (LATIN, FEMALE): (
        "Aisha Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena "
        "Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura "
        "Linda Lisa Lucia Margaret Maria Marie Mary Monika Olivia Patricia Priya Sarah Sofia Susan"
    ).split(),
    (LATIN, MALE): (
        "Ahmed Andrew Antonio Brian Carlos Charles Daniel David Diego Edward George Hans Henry "
        "Jacques James Javier John Jose Joseph Juan Kevin Klaus Louis Luis Matthew Michael Miguel "
        "Mohammed Nicolas Omar Pablo Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        CYRILLIC,
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        CYRILLIC,
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    (GREEK, FEMALE): "Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (GREEK, MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Self-introduction phrases that precede a name.
INTRODUCTIONS = ("My name is", "Mein Name ist", "Ich heiße", "Je m'appelle", "Me llamo")

# Gendered family name suffixes, as (masculine, feminine) pairs.
GENDERED_ENDINGS = (
    ("ski", "ska"),
    ("ov", "ova"),
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ский", "ская"),
    ("όπουλος", "οπούλου"),
    ("ίδης", "ίδου"),
    ("άκης", "άκη"),
)

"""Lookup tables of person names by script and role, used to detect names in text and to generate pseudonyms."""

FEMALE = "female"
MALE = "male"
NEUTRAL = "neutral"
FAMILY = "surname"
FEMALE_FAMILY = "surname_female"

# Honorifics, keyed by the gender they imply for the given name that follows.
TITLES = {
    FEMALE: "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Srta госпожа г-жа κυρία",
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr господин г-н κύριος",
    NEUTRAL: "Mx Dr Prof",
}

# Common given names and surnames.
NAMES = {
    (
        "Latin",
        FEMALE,
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
    "Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Petra Sabine Sarah Sophie Susan Ursula",
    (
        "Latin",
        MALE,
    ): "Andreas Antonio Bob Carlos Daniel David Diego François Hans Jacques James Javier John José "
    "Joseph Juan Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
    ("Latin", NEUTRAL): "Alex Casey Dominique Jamie Robin Sam",
    (
        "Latin",
        FAMILY,
    ): "Baker Becker Bernard Brown Clark Davis Dubois Fischer García Johnson Laurent López Martínez "
    "Miller Moreau Müller Romero Schmidt Smith Taylor Torres Wagner Weber Wilson",
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Cyrillic", FAMILY): "Волков Иванов Кузнецов Морозов Петров Попов Смирнов Соколов",
    (
        "Cyrillic",
        FEMALE_FAMILY,
    ): "Волкова Иванова Кузнецова Морозова Петрова Попова Смирнова Соколова",
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", MALE): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
    ("Greek", FAMILY): "Βλάχος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος",
    ("Greek", FEMALE_FAMILY): "Βλάχου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου",
}

# Consonants and vowels used to generate synthetic names and the letters in addresses.
LETTERS = {
    "Latin": ("bcdfghjklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρστφ", "αειο"),
}

# Suffixes that indicate a synthetic name's role.
ENDINGS = {
    ("Latin", FEMALE): "na lia ra",
    ("Latin", MALE): "no rio bert",
    ("Latin", NEUTRAL): "ley ren",
    ("Latin", FAMILY): "son ton mann rez",
    ("Cyrillic", FEMALE): "на лия",
    ("Cyrillic", MALE): "мир слав",
    ("Cyrillic", NEUTRAL): "ша ня",
    ("Cyrillic", FAMILY): "нов рев кин",
    ("Cyrillic", FEMALE_FAMILY): "нова рева кина",
    ("Greek", FEMALE): "νία λίνα",
    ("Greek", MALE): "νος λης",
    ("Greek", NEUTRAL): "λι ρι",
    ("Greek", FAMILY): "δάκης τόπουλος",
    ("Greek", FEMALE_FAMILY): "δάκη τοπούλου",
}

# Regex matching feminine surname suffixes in scripts with gendered surnames.
FEMALE_FAMILY_ENDING = "(?:ова|ева|ёва|ина|ая|ου|ού|η|ή|α|ά)$"

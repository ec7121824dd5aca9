"""Per-script reference data for detecting personal names and generating surrogates."""

from typing import NamedTuple

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"


class Script(NamedTuple):
    """Name data for a writing system. Names and suffixes are space-separated, keyed by gender."""

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]


# Common given names and gender-specific name suffixes.
SCRIPTS = {
    "Latin": Script(
        consonants="bdfghklmnprstv",
        vowels="aeiou",
        given_names={
            FEMALE: """Aisha Alice Amanda Ana Angela Anna Anne Barbara Camille Carmen Catherine
                Chloé Christine Claire Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel
                Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie
                Mary Melissa Michelle Monika Nancy Nicole Olga Olivia Patricia Priya Rachel Rebecca
                Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula""",
            MALE: """Ahmed Alexander Andreas Andrew Anthony Antonio Benjamin Bob Brian Carlos
                Charles Christopher Daniel David Diego Edward Eric François George Hans Henry Ivan
                Jacques James Jason Javier Jean John Jonathan José Joseph Juan Jürgen Kevin Klaus
                Luis Matthew Michael Michel Miguel Mohammed Nicolas Omar Paul Pedro Peter Pierre
                Richard Robert Stefan Steven Thomas William Wolfgang""",
            UNKNOWN: "Alex Casey Dominique Jamie Kim Robin Sam Sasha",
        },
        given_endings={
            FEMALE: "lia na ra ssa",
            MALE: "do mon rik us",
            UNKNOWN: "ley n ri",
        },
        family_endings=dict.fromkeys(
            (FEMALE, MALE, UNKNOWN), "berg lez mont ner son ton"
        ),
    ),
    "Cyrillic": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given_names={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
            UNKNOWN: "Валя Женя Саша",
        },
        given_endings={FEMALE: "лина ния ра", MALE: "мир слав тон", UNKNOWN: "ня ша"},
        family_endings={
            FEMALE: "лова нина рева",
            MALE: "лов нин рев",
            UNKNOWN: "ленко чук",
        },
    ),
    "Greek": Script(
        consonants="βγδκλμνπρστ",
        vowels="αειο",
        given_names={
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
            UNKNOWN: "Αλέξ",
        },
        given_endings={FEMALE: "λία νίκη ρα", MALE: "λης νος ρας", UNKNOWN: "λ ν"},
        family_endings={FEMALE: "δάκη πούλου", MALE: "δάκης πουλος", UNKNOWN: "γλου"},
    ),
}

# Honorifics in English, German, French, Spanish, Russian and Greek.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία",
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος",
    UNKNOWN: "Dr Prof Mx",
}

# Patterns for self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "[Mm]y name is",
    "[Mm]ein Name ist",
    "[Ii]ch heiße",
    "[Jj]e m['’]appelle",
    "[Mm]e llamo",
    "[Мм]еня зовут",
)

# Patterns for gender-specific suffixes of Russian and Greek family names.
GENDERED_FAMILY_NAMES = {
    FEMALE: "(?:[оеё]ва|ина|ая|ου|[ηή])$",
    MALE: "(?:[оеё]в|ин|[ио]й|ς)$",
}

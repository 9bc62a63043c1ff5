"""Common personal names by script, plus the syllables and suffixes used to generate synthetic names."""

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE, MALE, UNKNOWN = "female", "male", ""


@dataclass(frozen=True)
class Script:
    """Name data for a script, as space-separated lowercase words. A synthetic name is syllables plus a gendered suffix."""

    female: str
    male: str
    family: str
    syllables: str
    female_endings: str
    male_endings: str
    family_endings: str
    # (masculine, feminine) suffix pairs for family names.
    feminine_forms: tuple[tuple[str, str], ...] = ()


SCRIPTS = {
    "LATIN": Script(
        female="mary patricia jennifer linda elizabeth susan jessica sarah karen emily emma olivia alice anna maria "
        "laura julia sophie claire camille nathalie isabelle hélène sabine ursula monika katrin carmen lucía jane",
        male="james john robert michael william david richard joseph thomas charles daniel peter george henry bob "
        "pierre jacques nicolas françois luc hans jürgen klaus stefan wolfgang carlos josé javier miguel diego",
        family="smith johnson williams jones miller davis wilson taylor moore clark müller schmidt schneider fischer "
        "weber dubois moreau laurent lefebvre garcía rodríguez lópez sánchez",
        syllables="al an bel cor dar el fer gal hal is jor kel lor mar nor or per ros sel tor val wen",
        female_endings="a ia ina elle ette",
        male_endings="o us an ik bert",
        family_endings="son ton er mann ez ard",
    ),
    "CYRILLIC": Script(
        female="анна мария елена ольга наталья татьяна ирина екатерина светлана юлия",
        male="иван александр сергей дмитрий андрей алексей михаил николай владимир пётр",
        family="иванов смирнов кузнецов попов соколов лебедев козлов новиков морозов петров",
        syllables="бор вел гор дар лад мир рад свет тих яр",
        female_endings="ина ана ия",
        male_endings="ислав имир ан",
        family_endings="ов ев ин",
        feminine_forms=(
            ("ов", "ова"),
            ("ев", "ева"),
            ("ёв", "ёва"),
            ("ин", "ина"),
            ("ский", "ская"),
        ),
    ),
    "GREEK": Script(
        female="μαρία ελένη σοφία κατερίνα δήμητρα βασιλική",
        male="γιώργος νίκος δημήτρης κώστας γιάννης παναγιώτης",
        family="παπαδόπουλος παπαδάκης νικολαΐδης γεωργιάδης",
        syllables="αλ δημ θεοδ καλ λεων μαρ νικ στεφ",
        female_endings="ία ίνα ούλα",
        male_endings="ίδας ιανός άκης",
        family_endings="όπουλος ιάδης ίδης",
        feminine_forms=(("όπουλος", "οπούλου"), ("ης", "η")),
    ),
    "CJK": Script(
        female="秀英 桂英 玉兰 丽娜 婷婷 芳 娜",
        male="建国 建华 志强 俊杰 浩然 伟 磊",
        family="王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 朱 胡 郭 林 罗",
        syllables="子 文 晓 思 嘉 明 雨 欣 天 宇",
        female_endings="婷 娟 梅 玲",
        male_endings="强 军 刚 峰",
        family_endings="阳 门 官 孙",
    ),
}

# Honorifics and self-introduction phrases, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        [
            "Mr",
            "Sir",
            "Herr",
            "Herrn",
            "Monsieur",
            "Señor",
            "Sr",
            "г-н",
            "Господин",
            "先生",
        ],
        MALE,
    ),
    **dict.fromkeys(
        [
            "Mrs",
            "Ms",
            "Miss",
            "Frau",
            "Madame",
            "Mme",
            "Señora",
            "Sra",
            "г-жа",
            "Госпожа",
            "女士",
        ],
        FEMALE,
    ),
    **dict.fromkeys(["Dr", "Prof"], UNKNOWN),
    **dict.fromkeys(
        [
            "My name is",
            "my name is",
            "Ich heiße",
            "Je m'appelle",
            "Me llamo",
            "Меня зовут",
        ],
        UNKNOWN,
    ),
}

# Lowercase family name particles. Those added on the second line also mean "of", so they require a title.
PARTICLES = ("van der", "van den", "van", "de la", "da", "di", "bin")
PARTICLES_AFTER_TITLES = (*PARTICLES, "von der", "von", "del", "de", "du")

# Words that end the name of a shared mailbox, such as Customer Support.
DEPARTMENTS = frozenset(
    "admin care desk department info office relations resources sales service support team".split()
)

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in ((FEMALE, script.female), (MALE, script.male))
    for name in names.split()
}


def detect_script(name: str) -> Script:
    return SCRIPTS.get(unicodedata.name(name[0], "").split(" ")[0], SCRIPTS["LATIN"])


def infer_gender(given_name: str) -> str:
    """Guess the gender of an uncommon lowercase name by comparing its last letter with its script's female endings."""
    last_letters = {
        ending[-1] for ending in detect_script(given_name).female_endings.split()
    }
    return FEMALE if given_name[-1] in last_letters else MALE


def to_masculine(family_name: str) -> str:
    """Return the masculine form of a lowercase family name, so that both forms map to the same entity."""
    return _replace_suffix(
        family_name,
        [
            (feminine, masculine)
            for masculine, feminine in detect_script(family_name).feminine_forms
        ],
    )


def to_feminine(family_name: str) -> str:
    return _replace_suffix(family_name, detect_script(family_name).feminine_forms)


def _replace_suffix(
    name: str, suffix_pairs: tuple[tuple[str, str], ...] | list[tuple[str, str]]
) -> str:
    return next(
        (
            name.removesuffix(old) + new
            for old, new in suffix_pairs
            if name.endswith(old)
        ),
        name,
    )


def generate_name(original: str, name_type: str, attempt: int, rng: Random) -> str:
    """Generate a ``female``, ``male`` or ``family`` name in the same script as ``original``.

    The first attempt picks a common name. Retries build increasingly long synthetic names, so candidates never run out.
    """
    script = detect_script(original)
    if attempt == 0:
        return rng.choice(getattr(script, name_type).split())
    stem = "".join(rng.choices(script.syllables.split(), k=(attempt + 2) // 3))
    return stem + rng.choice(getattr(script, f"{name_type}_endings").split())

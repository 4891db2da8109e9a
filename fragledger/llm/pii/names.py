"""Detect personal names, infer their gender and script, and generate surrogate names.

A name is a title followed by capitalised words, or a known given name and a capitalised word.
Words are replaced independently, so a later "Smith" stays consistent with an earlier "Mary Smith".
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragledger.llm.pii.characters import seeded_choice, word_array

FEMALE, MALE = "female", "male"


class _Script(NamedTuple):
    """A script's common given names, plus the syllables and suffixes for synthetic names."""

    given: dict[str, str]
    syllables: str
    given_endings: dict[str, str]
    family_endings: str
    gendered_family_endings: str


_SCRIPTS = {
    "Cyrillic": _Script(
        {
            FEMALE: "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        "ба ве го да жи за ка ле ми но па ре со ту фе хо",
        {FEMALE: "на ра лия", MALE: "мир слав дим"},
        "нко вич",
        "ова|ева|ина|ская|ов|ев|ин|ский",
    ),
    "Greek": _Script(
        {
            FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
        },
        "βα γε δη ζα θε κα λι μα νι πα ρο σα τε φι χα",
        {FEMALE: "νία λένη", MALE: "νος λης"},
        "λης ρας",
        "ου|ος|ης|ας|η",
    ),
    "Latin": _Script(
        {
            FEMALE: """Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claire
                Claudia Elena Elizabeth Emily Emma Françoise Helen Isabel Isabelle Jane Jennifer
                Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle
                Monika Nancy Nathalie Olivia Patricia Petra Sabine Sandra Sarah Sofia Sophie
                Susan""",
            MALE: """Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher
                Daniel David Edward Francisco François George Hans Jacques James Javier Jean John
                José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Michel Miguel
                Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William
                Wolfgang""",
        },
        "ba be bo ca da del fa fer ga har jo ka la lin ma mor na or pa ra ro sa ta tor va wen",
        {FEMALE: "na lia ssa", MALE: "n rd mir"},
        "ler son ton nez ni rt",
        "ová|ska|ski|dóttir",
    ),
}
_TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία",
    MALE: "Mr Sir Herr Monsieur Señor Sr Господин господин Κύριος κύριος",
    None: "Dr Prof Mx",
}
_ABBREVIATED_TITLES = "Mrs Ms Mr Mx Sra Srta Sr Dr Prof".split()
_ATTEMPTS_WITH_REAL_NAMES = 3

NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"


def _get_given_names(gender: str) -> list[str]:
    return [
        name for script in _SCRIPTS.values() for name in script.given[gender].split()
    ]


def _build_title_pattern(*genders: str | None) -> str:
    titles = (title for gender in genders for title in _TITLES[gender].split())
    return (
        "(?:" + "|".join(t + r"\.?" * (t in _ABBREVIATED_TITLES) for t in titles) + ") "
    )


_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(_get_given_names(FEMALE) + _get_given_names(MALE)) + ") "
)
_INITIAL_PATTERN = r"(?:\p{Lu}\. )?"
PERSON_PATTERN = (
    r"(?=\p{L}++\.? \p{Lu})"
    rf"(?:(?:{_build_title_pattern(*_TITLES)}){{1,3}}(?:{NAME_WORD} )?|(?:{_GIVEN_NAME_PATTERN}){{1,2}}){_INITIAL_PATTERN}{NAME_WORD}"
)


def extract_name_words(mentions: Column) -> Column:
    """Return the distinct name words in newline-separated ``mentions``, excluding titles."""
    words = F.regexp_extract_all(mentions, F.lit(NAME_WORD), 0)
    return F.array_except(words, word_array(" ".join(_TITLES.values()).split()))


def extract_given_names(mentions: Column, gender: str) -> Column:
    """Return the given names of one gender, using the name lists and falling back to titles."""
    gender_names = word_array(_get_given_names(gender))
    other_gender_names = word_array(
        _get_given_names(MALE if gender == FEMALE else FEMALE)
    )
    titled_name_pattern = rf"{_build_title_pattern(gender)}(?:{_build_title_pattern(None)})?({NAME_WORD}) \p{{Lu}}"
    titled_names = F.regexp_extract_all(mentions, F.lit(titled_name_pattern), 1)
    return F.array_union(
        F.array_intersect(extract_name_words(mentions), gender_names),
        F.array_except(titled_names, other_gender_names),
    )


def generate_name(
    name: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a lower-case name of the same script and gender. Later attempts give longer names."""
    syllable_indices = F.sequence(F.lit(0), 1 + F.shiftright(attempt, 1))

    def generate_for_script(script: _Script) -> Column:
        syllables = F.transform(
            syllable_indices, lambda i: seeded_choice(script.syllables.split(), seed, i)
        )
        stem = F.array_join(syllables, "")

        def generate_given_name(target_gender: str) -> Column:
            real_name = seeded_choice(
                script.given[target_gender].lower().split(), seed, -1
            )
            synthetic_name = F.concat(
                stem,
                seeded_choice(script.given_endings[target_gender].split(), seed, -1),
            )
            return F.when(attempt < _ATTEMPTS_WITH_REAL_NAMES, real_name).otherwise(
                synthetic_name
            )

        suffix = F.coalesce(
            F.regexp_substr(name, F.lit(f"(?:{script.gendered_family_endings})$")),
            seeded_choice(script.family_endings.split(), seed, -1),
        )
        gender_cases = (
            F.when(gender == g, generate_given_name(g)) for g in (FEMALE, MALE)
        )
        return F.coalesce(*gender_cases, F.concat(stem, suffix))

    names_by_script = {
        label: generate_for_script(script) for label, script in _SCRIPTS.items()
    }
    latin_name = names_by_script.pop("Latin")
    script_cases = (
        F.when(name.rlike(rf"^\p{{Is{label}}}"), generated)
        for label, generated in names_by_script.items()
    )
    return F.coalesce(*script_cases, latin_name)

"""Detect personally identifiable information (PII) in text with Spark's built-in regex functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common given names by script and gender, excluding names that are also common words.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Isabel Jane Jennifer Jessica "
        "Julia Laura Linda Lisa Margaret Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Christopher Daniel David George Jacques James Javier John Joseph Juan "
        "Kevin Klaus Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL_PATTERN = (
    r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
# Card check digits are not validated, because a mistyped number still exposes most of the real one.
_NUMBER_PATTERNS = {
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){6,13}\d",
}
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_SURNAME_PATTERN = (
    r"\p{Lu}(?:[\p{L}\p{M}]{1,40}+(?:['’-]\p{Lu}\p{L}+)?|['’]\p{Lu}\p{L}+)"
)
# A subsequent word of a name: capitalised, and one space after the title or name that was just matched.
_NEXT_NAME_PATTERN = (
    rf"(?<=\G )(?<=\p{{Lu}}\p{{Ll}}{{0,30}}\.? )(?:\p{{Lu}}\.|{_SURNAME_PATTERN})"
)
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"

_MENTION_PATTERN = (
    rf"{_WORD_START}(?:{_EMAIL_PATTERN}"
    rf"|(?=[\d+(])(?:{'|'.join(_NUMBER_PATTERNS.values())})(?!\d)"
    rf"|(?=\p{{Lu}})(?:{_TITLE_PATTERN}(?= \p{{Lu}})|(?:{_GIVEN_NAME_PATTERN}){_WORD_END}|{_NEXT_NAME_PATTERN}))"
)


def _extract_matches(text: Column, pattern: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _is_surname(mention: Column) -> Column:
    return mention.rlike(
        rf"^(?!(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN})\z){_SURNAME_PATTERN}\z"
    )


def _build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches all mentions in a text, including standalone occurrences of its surnames.

    A surname that also appears in lower case is treated as a common word, which may be capitalised for other reasons.
    """
    common_words = F.transform(
        _extract_matches(text, rf"{_WORD_START}\p{{Ll}}++(?![@.]\p{{L}})"), F.initcap
    )
    surnames = F.array_except(
        F.filter(_extract_matches(text, _MENTION_PATTERN), _is_surname), common_words
    )
    # Sort descending to try a compound surname before its prefix. With no surnames, the alternation never matches.
    alternation = F.concat_ws("|", F.sort_array(surnames, asc=False), F.lit("(?!)"))
    return F.concat(
        F.lit(rf"{_MENTION_PATTERN}|(?=\p{{Lu}}){_WORD_START}(?:"),
        alternation,
        F.lit(f"){_WORD_END}"),
    )


def extract_mentions(texts: DataFrame, key: str) -> DataFrame:
    """Return the ``key``, ``position`` and ``mention`` of each PII match. Each word of a name is a separate mention.

    Only texts that contain a surname are scanned more than once.
    """
    text = F.col("text")
    initial_matches = F.col("found")
    mentions = F.when(
        F.exists(initial_matches, _is_surname),
        _extract_matches(text, _build_mention_pattern(text)),
    ).otherwise(initial_matches)
    with_matches = texts.select(
        key, text, _extract_matches(text, _MENTION_PATTERN).alias("found")
    )
    return with_matches.select(key, F.posexplode(mentions).alias("position", "mention"))


def split_on_mentions(text: Column, has_names: Column) -> Column:
    """Split a text into the segments around its mentions. ``has_names`` is whether any mention is a ``name``."""
    return F.split(
        text,
        F.when(has_names, _build_mention_pattern(text)).otherwise(_MENTION_PATTERN),
    )


def classify_mention(mention: Column) -> Column:
    """Classify as ``email``, ``card``, ``ip``, ``ssn``, ``phone``, ``title``, ``given`` (listed name) or ``name``."""
    patterns = {
        "email": _EMAIL_PATTERN,
        **_NUMBER_PATTERNS,
        "title": _TITLE_PATTERN,
        "given": _GIVEN_NAME_PATTERN,
    }
    entity_types = (
        F.when(mention.rlike(rf"^(?:{pattern})\z"), entity_type)
        for entity_type, pattern in patterns.items()
    )
    return F.coalesce(*entity_types, F.lit("name"))

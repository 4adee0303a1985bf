"""Pseudonymize personal data with keyed, format-preserving surrogates, using only built-in Spark functions.

Each mention is split into a non-identifying ``head`` and ``tail`` that are preserved, such as a country code or the
feminine suffix of a surname, and the value between them. The value is then represented only by a keyed digest and a
format pattern (``shape``), so no personal data reaches the shared folder. Each distinct value gets one surrogate across
the corpus, which is formatted to match the ``layout`` (separators and casing) of each mention.
"""

import hmac
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.llm.entities import (
    GIVEN_NAMES,
    split_on_mentions,
    extract_mentions,
    classify_mention,
)
from wirefold.llm.tables import (
    ScratchTables,
    map_lookup,
    scratch_tables,
    materialize,
    unique_column_name,
)
from wirefold.operators.columns import alias_columns
from wirefold.operators.joins import broadcast_if_small
from wirefold.session import observe_metrics

# In a format pattern, each key is a placeholder for any character of its alphabet. Other characters are literals.
_ALPHABETS = {
    "#": digits,
    "^": digits[2:],
    "x": ascii_lowercase,
    "b": "bcdfghklmnprstvwz",
    "a": "aeiou",
    "б": "бвгдзклмнпрстфх",
    "а": "аеиоу",
    "β": "βγδζθκλμνπρτφχ",
    "α": "αεηιο",
}
# Consonant and vowel placeholders for non-Latin scripts.
_SYLLABLES = {"Cyrillic": "ба", "Greek": "βα"}
# Matches gendered surname suffixes and the period after an initial.
_NAME_SUFFIX_PATTERN = r"(?<=..)(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|ος|ου|ης|ας|ov[aá]?|eva?|sk[ia]|son|dóttir)\z|\.\z"
_COUNTRY_CODE_PATTERN = r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)"
_DIGIT_KINDS = ("card", "ssn", "phone")
# After this many collisions, a value's format is considered nearly exhausted and is relaxed.
_STRICT_ATTEMPTS = 4
_MAX_ATTEMPTS = 64
# Upper bound on the overhead of a row field or array element, excluding its text.
_EDIT_BYTES = 32


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _text_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _keyed_digest(secret: str, value: Column) -> Column:
    """Return the keyed digest that identifies a value of the row's ``kind``."""
    key = hmac.new(secret.encode(), b"values", "sha256").hexdigest()
    return F.unhex(
        F.sha2(F.concat_ws(":", F.lit(key), "kind", value), 256).substr(1, 32)
    )


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each known given name to the next of the same script and gender in a keyed order, so none is used twice."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(ordered, ordered[1:] + ordered[:1]))
    return mapping


def _format_pattern(kind: Column, value: Column) -> Column:
    digit_pattern = F.regexp_replace(value, r"\p{N}", "#")
    email_pattern = digit_pattern
    syllable = F.lit("ba")
    for script, (consonant, vowel) in _SYLLABLES.items():
        email_pattern = F.regexp_replace(email_pattern, rf"\p{{Is{script}}}", consonant)
        syllable = F.when(
            value.rlike(rf"^\p{{Is{script}}}"), consonant + vowel
        ).otherwise(syllable)
    other_letter = rf"[\p{{L}}&&[^{''.join(_SYLLABLES.values())}]]"
    return (
        F.when(
            kind == "name", F.left(F.repeat(syllable, F.length(value)), F.length(value))
        )
        .when(kind == "email", F.regexp_replace(email_pattern, other_letter, "x"))
        .when(
            kind == "card",
            F.concat(value.substr(1, 1), F.substr(digit_pattern, F.lit(3))),
        )
        .when(kind == "phone", F.regexp_replace(digit_pattern, "^####", "^##^"))
        .when(kind.isin("ip", "ssn"), digit_pattern)
    )


def _extract_mentions(docs: DataFrame, secret: str) -> DataFrame:
    """Return one row per mention in each distinct text. The rows identify no one without the secret."""
    mention = F.col("mention")
    kind = F.col("kind")
    core = F.col("core")
    prefix = F.when(kind.isin("title", "given"), mention).otherwise(
        F.regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0)
    )
    suffix = F.when(
        kind == "name", F.regexp_extract(mention, _NAME_SUFFIX_PATTERN, 0)
    ).otherwise(F.regexp_extract(mention, r"\.\p{L}+\z", 0))
    stripped = F.substring(
        mention,
        F.length("head") + 1,
        F.length(mention) - F.length("head") - F.length("tail"),
    )
    value = F.when(
        kind.isin(*_DIGIT_KINDS), F.regexp_replace(core, r"\D", "")
    ).otherwise(F.lower(core))
    layout = F.when(
        kind.isin(*_DIGIT_KINDS), F.regexp_replace(core, r"\d", "#")
    ).otherwise(
        F.regexp_replace(F.regexp_replace(core, r"\P{Lu}", "x"), r"\p{Lu}", "X")
    )
    return (
        extract_mentions(
            docs.select(_text_hash().alias("text_key"), "text"), "text_key"
        )
        .withColumn("kind", classify_mention(mention))
        .withColumns({"head": prefix, "tail": suffix})
        .withColumn("core", stripped)
        .withColumn("value", value)
        .select(
            "text_key",
            "position",
            "kind",
            "tail",
            F.coalesce(
                map_lookup(F.col("head"), _build_given_name_mapping(secret)), "head"
            ).alias("head"),
            *alias_columns(
                entity=_keyed_digest(secret, F.col("value")),
                shape=_format_pattern(kind, F.col("value")),
                layout=layout,
            ),
        )
        .distinct()
    )


def _with_check_digit(number: Column) -> Column:
    """Append the Luhn check digit to a string of digits."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.reverse(_split_characters(number)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_candidates(entities: DataFrame, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate`` derived only from the entity's digest, its format pattern and the attempt number."""
    kind = F.col("kind")
    shape = F.col("shape")
    relaxation = max(attempt + 1 - _STRICT_ATTEMPTS, 0)

    def hash_mod(modulus: Column, index: Column) -> Column:
        return F.pmod(F.xxhash64("entity", F.lit(attempt), index), modulus).cast("int")

    def generate_character(placeholder: Column, index: Column) -> Column:
        alphabet = F.coalesce(map_lookup(placeholder, _ALPHABETS), placeholder)
        return F.substring(alphabet, hash_mod(F.length(alphabet), index) + 1, 1)

    def generate_octet(placeholders: Column, index: Column) -> Column:
        if relaxation:
            return hash_mod(F.lit(254), index) + 1
        minimum, range_size = (
            F.element_at(F.lit(values), F.length(placeholders))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return minimum + hash_mod(range_size, index)

    padded_shape = F.concat(
        shape,
        F.repeat(
            F.when(kind.isin(*_DIGIT_KINDS), "#").otherwise(shape.substr(-2, 2)),
            relaxation,
        ),
    )
    candidate = F.when(
        kind == "ip",
        F.array_join(F.transform(F.split(shape, r"\."), generate_octet), "."),
    ).otherwise(
        F.array_join(
            F.transform(_split_characters(padded_shape), generate_character), ""
        )
    )
    surrogate = F.col("surrogate")
    checksummed = F.when(kind == "card", _with_check_digit(surrogate)).otherwise(
        surrogate
    )
    return entities.withColumn("surrogate", candidate).withColumn(
        "surrogate", checksummed
    )


def _assign_surrogates(
    mentions: DataFrame, secret: str, scratch: ScratchTables
) -> DataFrame:
    """Assign each ``entity`` a unique ``surrogate`` that differs from every original value in the corpus.

    An entity retries if its candidate is already taken or was also generated for an entity with a smaller digest.
    """
    entities = scratch.keep(
        mentions.filter("shape IS NOT NULL")
        .select("entity", "kind", "shape")
        .distinct()
    )
    pending = entities
    assigned = []
    reserved = entities.select(F.col("entity").alias("claim"))
    is_first = F.row_number().over(Window.partitionBy("claim").orderBy("entity")) == 1
    for attempt in range(_MAX_ATTEMPTS):
        candidates = _generate_candidates(pending, attempt).withColumn(
            "claim", _keyed_digest(secret, F.col("surrogate"))
        )
        joined = candidates.join(
            reserved.withColumn("taken", F.lit(True)), "claim", "left"
        )
        results, collision_count = scratch.keep_measured(
            joined.withColumn("won", is_first & F.col("taken").isNull()),
            F.count_if(~F.col("won")),
        )
        assigned.append(results.filter("won"))
        if not collision_count:
            return reduce(DataFrame.union, assigned).select("entity", "surrogate")
        pending = results.filter("NOT won").select(entities.columns)
        reserved = reserved.union(assigned[-1].select("claim"))
    raise RuntimeError(
        "The corpus holds so many addresses that no unused ones are left as surrogates"
    )


def _format_surrogate() -> Column:
    """Format a surrogate with the original mention's separators and casing."""
    characters = _split_characters(F.col("surrogate"))
    separated = F.zip_with(
        F.split("layout", "#"),
        characters,
        lambda sep, digit: F.concat_ws("", sep, digit),
    )
    cased = F.zip_with(
        _split_characters(F.col("layout")),
        characters,
        lambda x, c: F.when(x == "X", F.upper(c)).otherwise(c),
    )
    return F.concat_ws(
        "",
        "head",
        F.when(F.col("kind").isin(*_DIGIT_KINDS), separated).otherwise(cased),
        "tail",
    )


def replace_personal_data(
    docs: DataFrame, secret: str, count_col: str = "n_entities"
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, and add the number of replaced mentions as ``count_col``.

    Covers email and IPv4 addresses, card, social security and phone numbers, known given names, and capitalized
    words that directly follow a title or such a name, including their standalone occurrences in the same text.
    A surrogate preserves the original's length, separators, casing, script (Latin, Cyrillic or Greek) and gender. Card
    numbers keep their network and a valid check digit. A format is relaxed only when it runs out of unused values.
    A value maps to the same surrogate across spellings and documents, and distinct values get distinct surrogates.

    Texts that are null, empty or free of personal data are unchanged. IDs are not used, so they may be null or
    duplicated. The texts are shuffled only if their edits are too large to broadcast. Anyone who knows the secret can
    verify a guess at an original value, so it must be protected like the data itself.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    edit_columns = [
        unique_column_name(docs, name)
        for name in ("text_key", "inserts", "replaced", "has_names")
    ]
    join_key, replacements, replaced_count, has_names = map(F.col, edit_columns)
    with scratch_tables(docs.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(docs, secret))
        sorted_replacements = F.sort_array(
            F.collect_list(F.struct("position", "insert"))
        )["insert"]
        edits_per_text = (
            mentions.join(
                _assign_surrogates(mentions, secret, scratch), "entity", "left"
            )
            .withColumn("insert", _format_surrogate())
            .groupBy("text_key")
            .agg(
                sorted_replacements,
                F.count_if(F.col("kind") != "title"),
                F.bool_or(F.col("kind") == "name"),
            )
            .toDF(*edit_columns)
        )
        row_bytes = _EDIT_BYTES * (
            F.size(replacements) + len(edit_columns)
        ) + F.octet_length(F.array_join(replacements, ""))
        observed, observation = observe_metrics(edits_per_text, size=F.sum(row_bytes))
        edits = broadcast_if_small(materialize(observed), observation.get["size"])
    segments = split_on_mentions(F.col("text"), has_names)
    interleaved = F.zip_with(
        segments,
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    text = F.when(replacements.isNull(), F.col("text")).otherwise(
        F.array_join(interleaved, "")
    )
    joined = docs.join(edits, _text_hash() == join_key, "left")
    return joined.withColumns(
        {"text": text, count_col: F.zeroifnull(replaced_count)}
    ).drop(*edit_columns)


def derive_corpus_secret(docs: DataFrame) -> str:
    """Derive a deterministic secret that can only be computed with access to every original text."""
    digest = F.sha2("text", 256)
    parts = (
        F.conv(digest.substr(start, 15), 16, 10).cast("decimal(20)")
        for start in (1, 16, 31, 46)
    )
    return str(tuple(docs.agg(*map(F.sum, parts)).first()))

"""Convert conversations into training examples, one per assistant turn, and parse them back.

An example is ``<s>`` followed by its turns, each enclosed in start and end tokens::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[TEXT]42[/TEXT]

A special token inside a role or text is escaped with a backslash after its first character. A token that already has
backslashes there gets one more, so escaping is reversible. Other text is never changed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.llm.tables import map_lookup
from wirefold.operators.columns import alias_columns, named_struct

ASSISTANT = "assistant"
_BOS_TOKEN = "<s>"
_ROLE_START_TOKENS = {"system": "[SYS]", "user": "[INST]", ASSISTANT: "[REPLY]"}
_ROLE_END_TOKENS = {"system": "[/SYS]", "user": "[/INST]", ASSISTANT: "</s>"}
_SPECIAL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:s>|(?:SYS|INST|REPLY|ROLE|TEXT)\]))"
_START_TOKEN_PATTERN = r"(?s)\A\[(?:SYS|INST|REPLY|ROLE\](.*?)\[TEXT)\]"
_END_TOKEN_PATTERN = r"\[/(?:SYS|INST|TEXT)\]|</s>"
_EXAMPLES_PER_CHUNK = 16


def escape_special_tokens(text: Column) -> Column:
    """Escape all special tokens in the text."""
    return F.regexp_replace(text, rf"([<\[]){_SPECIAL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape_special_tokens(text: Column) -> Column:
    """Reverse :func:`escape_special_tokens`."""
    return F.regexp_replace(text, rf"([<\[])\\{_SPECIAL_TOKEN_LOOKAHEAD}", "$1")


def _build_transcripts(turns: DataFrame) -> DataFrame:
    """Return each conversation's full ``text`` and the end offsets and loss masks of its examples (``cuts``)."""
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    start_token = F.coalesce(
        map_lookup(role, _ROLE_START_TOKENS),
        F.concat(F.lit("[ROLE]"), escape_special_tokens(role), F.lit("[TEXT]")),
    )
    end_token = F.coalesce(map_lookup(role, _ROLE_END_TOKENS), F.lit("[/TEXT]"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    formatted_turn = F.col("marked")
    end = F.col("end")
    is_reply = F.col("role") == ASSISTANT
    example_bounds = named_struct(
        n_turns="number",
        end=end,
        loss_start=F.when(
            is_reply,
            end - F.length(formatted_turn) + len(_ROLE_START_TOKENS[ASSISTANT]),
        ).otherwise(end),
        loss_end=F.when(is_reply, end - len(_ROLE_END_TOKENS[ASSISTANT])).otherwise(
            end
        ),
    )
    position_columns = alias_columns(
        number=F.row_number().over(turn_window),
        end=F.sum(F.length(formatted_turn)).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        + len(_BOS_TOKEN),
        is_last=F.lead("role").over(turn_window).isNull(),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", formatted_turn)))[
        "marked"
    ]
    return (
        turns.select("conv_id", "turn", *alias_columns(role=role, text=text))
        .repartition("conv_id")
        .withColumn(
            "marked", F.concat(start_token, escape_special_tokens(text), end_token)
        )
        .select("conv_id", "role", "marked", *position_columns)
        .groupBy("conv_id")
        .agg(
            F.concat(F.lit(_BOS_TOKEN), F.array_join(sorted_turns, "")).alias("text"),
            F.sort_array(
                F.collect_list(F.when(is_reply | F.col("is_last"), example_bounds))
            ).alias("cuts"),
        )
    )


def build_training_examples(turns: DataFrame) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example has ``conv_id``, ``n_turns``, ``text`` and a loss mask: the zero-based code point range from
    ``loss_start`` to ``loss_end`` (exclusive), which covers exactly the last reply. A conversation that does not end
    with a reply gets an extra example with an empty mask, so that no turn is lost.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. No row is ever larger than a conversation's
    last example. The expansion is quadratic in the number of turns, so it is distributed across tasks.
    """
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_CHUNK))
    )
    return (
        _build_transcripts(turns)
        .withColumn("share", chunk_starts)
        .withColumn("cuts", F.slice("cuts", "share", _EXAMPLES_PER_CHUNK))
        .repartition("conv_id", "share")
        .select("conv_id", "text", F.inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            F.left("text", F.col("end").cast("int")).alias("text"),
            "loss_start",
            "loss_end",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of ``role`` and ``text`` structs, one per turn."""
    role_by_start_token = {
        start_token: role for role, start_token in _ROLE_START_TOKENS.items()
    }

    def parse_turn(turn: Column) -> Column:
        start_token, role = (
            F.regexp_extract(turn, _START_TOKEN_PATTERN, group) for group in (0, 1)
        )
        body = F.substr(turn, F.length(start_token) + 1)
        return named_struct(
            role=F.coalesce(
                map_lookup(start_token, role_by_start_token),
                unescape_special_tokens(role),
            ),
            text=unescape_special_tokens(body),
        )

    turns = F.split(F.substr(text, F.lit(len(_BOS_TOKEN) + 1)), _END_TOKEN_PATTERN)
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape_special_tokens(F.substring("text", start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Rebuild each conversation from its examples and return counts and digests to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text on separate lines. ``loss_sha256`` and ``loss_chars`` cover
    all trainable text in order, and ``formatted_chars`` is the total length of all examples.
    """
    turns = F.col("turns")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    replies = F.sort_array(
        F.collect_list(named_struct(n_turns="n_turns", reply=extract_trainable_text()))
    )["reply"]
    aggregates = alias_columns(
        longest=F.max(F.struct("n_turns", "text")),
        loss=F.array_join(replies, ""),
        formatted_chars=F.sum(F.length("text")),
    )
    digests = alias_columns(
        n_turns=F.size(turns).cast("long"),
        turns_sha256=F.sha2(F.array_join(lines, ""), 256),
        loss_chars=F.length("loss").cast("long"),
        loss_sha256=F.sha2("loss", 256),
    )
    parsed = (
        examples.groupBy("conv_id")
        .agg(*aggregates)
        .withColumn("turns", parse_turns(F.col("longest.text")))
    )
    return parsed.select("conv_id", *digests, "formatted_chars")

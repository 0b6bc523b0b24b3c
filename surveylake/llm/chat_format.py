"""Chat formatting by prefix-target expansion, in DataFrame functions only.

Every assistant turn becomes its own training example: all turns before it are the context, and only its reply is
trainable. The template marks each turn as ``<|role|>ROLE<|text|>TEXT<|end|>``. Roles and texts are escaped so that they
can never hold ``<|``: a backslash is doubled, then ``<|`` becomes ``<\\|``; :func:`unescape` undoes both.

The contexts of one conversation are prefixes of each other, so n turns would cost n² turns of storage if each example
spelled its context out. A formatted conversation therefore holds its text once, and an example is the length of its context
in that text: what comes next, up to the end of the turn, is the reply. :func:`expand_examples` makes a row of each example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text without any ``<|``, reversibly; null is an empty text."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def mark_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, its ``place``, the turn ``marked`` by the template, and the ``context_chars``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered by ``turn`` (nulls
    first), then role and text, so repeated rows stay, each as a turn of its own. A null role or text is an empty one;
    turns with a null ``conv_id`` form one conversation.

    ``context_chars`` is the length of all that a trained turn's reply is written after: the turns before it and the opening
    of its own. Other turns have none.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opening = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT))
    return (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("opening", opening)
        .withColumn("marked", F.concat("opening", escape(F.col("text")), F.lit(END)))
        .withColumn("chars", F.length("marked").cast("long"))
        .select(
            "conv_id",
            F.row_number().over(order).alias("place"),
            "marked",
            F.when(F.col("role") == trained_role, before + F.length("opening")).alias("context_chars"),
        )
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its text with every turn once, and ``examples``, their context lengths.

    Examples are in order of the turns; a conversation without a trained turn has none. Both lie in one row, as long as the
    conversation is.
    """
    return (
        mark_turns(turns, trained_role)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "marked", "context_chars"))).alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.marked", "").alias("formatted"),
            F.array_compact("turns.context_chars").alias("examples"),
        )
    )


def expand_examples(formatted: DataFrame) -> DataFrame:
    """One row per training example: all columns but ``examples``, and ``context_chars`` and ``target``.

    The context is the first ``context_chars`` characters of ``formatted``. The ``target`` is the reply read from there, still
    escaped and without its end mark; it alone is under the loss mask. A conversation without examples has one row with nulls.
    """
    rest = F.substring("formatted", F.col("context_chars").cast("int") + 1, F.length("formatted"))
    return formatted.select(
        *[c for c in formatted.columns if c != "examples"], F.explode_outer("examples").alias("context_chars")
    ).withColumn("target", F.substring_index(rest, END, 1))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, unescaped: an array of ``role, text`` structs."""
    marked = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    parts = F.transform(marked, lambda t: F.split(F.substring(t, F.lit(len(ROLE) + 1), F.length(t)), r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: per ``conv_id`` the turns and the trainable text, as counts and digests.

    ``turns_sha256`` covers ``role, newline, text, newline`` of each turn; ``loss_sha256`` the replies of all examples,
    joined; ``loss_chars`` and ``formatted_chars`` count code points.
    """
    said = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    conversation = ("conv_id", "n_turns", "turns_sha256", "formatted_chars")
    digests = format_conversations(turns).select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "examples",
    )
    reply = F.when(F.col("context_chars").isNotNull(), F.struct("context_chars", unescape(F.col("target")).alias("text")))
    return (
        expand_examples(digests)
        .groupBy(*conversation)
        .agg(F.array_join(F.sort_array(F.collect_list(reply))["text"], "").alias("loss"))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )

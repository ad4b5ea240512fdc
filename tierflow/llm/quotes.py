"""Conversations from messages that quote each other, without the quotes.

Lines that begin with ``>`` quote another message, one sign for each level.
A quoted passage, or a paragraph or line of it, is found again by a hash among
the messages' own words, which tells which message a reply answers. Replies then
follow what they answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.components import components
from tierflow.llm.tables import stored, with_last_before, with_running_sums

_QUOTED = r"^[ \t]*(>[> \t]*)?"


def _lines(text: Column) -> Column:
    """Every line with its quote level (number of leading ``>``) and the rest."""
    signs = lambda line: F.regexp_extract(line, _QUOTED, 1)
    return F.transform(
        F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(signs(line), "[^>]", "")).alias("level"),
            F.when(signs(line) == "", line).otherwise(F.regexp_replace(line, _QUOTED, "")).alias("rest"),
        ),
    )


def _normalised(text: Column) -> Column:
    """Lower case, with single blanks: mail programs break and indent quoted lines anew."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _passages(lines: Column) -> Column:
    """Successive lines of one level as one passage, in order."""
    count = F.size(lines)
    numbers = F.sequence(F.lit(0), count - 1)
    level = lambda i: F.get(lines, i)["level"]
    firsts = F.filter(numbers, lambda i: (i == 0) | (level(i) != level(i - 1)))
    lasts = F.filter(numbers, lambda i: (i == count - 1) | (level(i) != level(i + 1)))
    rest = lambda i, j: F.array_join(F.transform(F.slice(lines, i + 1, j - i + 1), lambda line: line["rest"]), "\n")
    return F.zip_with(firsts, lasts, lambda i, j: F.struct(level(i).alias("level"), rest(i, j).alias("rest")))


def _pieces(passages: Column) -> Column:
    """Length and hash of all passages, their paragraphs and their lines.

    Parts without a letter or digit, such as rules between sections, are left out.
    """
    parts = lambda text: F.filter(F.concat(F.split(text, r"\n\s*\n"), F.split(text, "\n")), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    texts = F.array_distinct(F.transform(F.concat(passages, F.flatten(F.transform(passages, parts))), _normalised))
    return F.transform(F.filter(texts, lambda x: x != ""), lambda x: F.struct(F.length(x).alias("size"), F.xxhash64(x).alias("piece")))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages in reply order: ``conversation_id``, ``position``, ``message_id``, ``reply_to``, ``quote_levels`` and ``text``.

    ``messages`` has ``message_id`` (ascending in time), ``thread`` (where quotes
    are looked up, such as a mailing list) and ``text``. A message answers the
    earlier one in its thread whose own words it quotes at the lowest level, by the
    longest passage, paragraph or line found; if several have it, the latest.
    ``conversation_id`` is the first message that such links lead to, so a
    message without known quotes starts a conversation. Quoted lines are removed
    from ``text``; null becomes the empty text. Rows without an id are left out, and
    one of those that share an id is used.
    """
    kept = messages.where("message_id is not null").groupBy("message_id").agg(F.max(F.struct("thread", "text")).alias("x"))
    lines = kept.select("message_id", "x.thread", _lines(F.col("x.text")).alias("lines"))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["rest"]), "\n")
    text = F.regexp_replace(own, r"^\s+|\s+$", "")
    passages = lines.select("message_id", "thread", text.alias("text"), _passages(F.col("lines")).alias("passages"), F.array_max("lines.level").alias("quote_levels"))
    at_level = lambda level: F.transform(F.filter("passages", lambda x: x["level"] == level), lambda x: x["rest"])
    levels = F.filter(F.array_distinct("passages.level"), lambda level: level > 0)
    quoted = F.transform(levels, lambda level: F.struct(level.alias("level"), _pieces(at_level(level)).alias("pieces")))
    parsed = stored(passages.select("message_id", "thread", "text", "quote_levels", _pieces(F.concat(F.array("text"), at_level(F.lit(0)))).alias("own"), quoted.alias("quoted")), "parsed-messages")

    # In this order, the last original before a quote is the latest earlier message with that piece, if any has it.
    originals = parsed.select("thread", F.explode("own").alias("x"), "message_id").select("thread", "x.*", "message_id", F.lit(0).alias("level"))
    quotes = parsed.select("thread", F.explode("quoted").alias("q"), "message_id").select("thread", F.explode("q.pieces").alias("x"), "message_id", "q.level")
    pieces = originals.unionByName(quotes.select("thread", "x.*", "message_id", "level"))
    order = [F.col("thread"), F.col("piece"), F.col("message_id"), F.col("level") == 0]
    original = F.when(F.col("level") == 0, F.struct("thread", "piece", "message_id"))
    placed = with_last_before(pieces, order, "original", original).where("level > 0 and original.thread <=> thread and original.piece = piece")
    answers = placed.groupBy("message_id").agg(F.min(F.struct("level", -F.col("size"), (-F.col("original.message_id")).alias("latest"))).alias("x"))
    answers = stored(answers.select("message_id", (-F.col("x.latest")).alias("reply_to")), "replies")

    roots = components(answers).withColumnRenamed("node", "message_id")
    joined = parsed.drop("own", "quoted").join(answers, "message_id", "left").join(roots, "message_id", "left")
    joined = joined.select(F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "reply_to", "quote_levels", "text")
    placed = with_running_sums(joined, [F.col("conversation_id"), F.col("message_id")], {"place": F.lit(1)})
    first = placed.where("conversation_id = message_id").select("conversation_id", F.col("place").alias("first"))
    return placed.join(first, "conversation_id").select(
        "conversation_id", (F.col("place") - F.col("first")).alias("position"), "message_id", "reply_to", "quote_levels", "text"
    )

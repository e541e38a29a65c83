"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, or an attached image, audio clip or
document.  A visitor flattens the parts in order into one string in which each
attachment leaves a placeholder, and records the attachment and the tokens it
will expand to.  Control strings inside texts are escaped, so the turns can be
read back exactly.

A conversation is the sequence of its turns' strings.  They stay one row a
turn, so a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of one content part; those that do not apply to its type are null.
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024
_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_UNESCAPED = {v[1]: k for k, v in _ESCAPES.items()}


def escaped(text: Column) -> Column:
    """The text without ``<`` and ``>``, which then only occur in control strings."""
    for plain, safe in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", lambda m: _UNESCAPED[m[1]], text)


def _patches(part: Column) -> Column:
    side = lambda name: F.greatest(F.ceil(F.coalesce(part[name], F.lit(1)) / PATCH_PIXELS), F.lit(1))
    return side("width") * side("height")


#: How many tokens an attachment of each type expands to.
EXPANSION: dict[str, Callable[[Column], Column]] = {
    "image": _patches,
    "audio": lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND),
    "document": lambda part: F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE,
}


#: Stands for an attachment of any other type.
OTHER = "file"


def _visited(part: Column) -> Column:
    """What the part leaves in the string, and its attachment if it is one."""
    piece, tokens = F.lit(None).cast("string"), F.lit(None).cast("long")
    for kind, count in EXPANSION.items():
        piece = F.when(part["type"] == kind, F.lit(f"<{kind}>")).otherwise(piece)
        tokens = F.when(part["type"] == kind, count(part).cast("long")).otherwise(tokens)
    text = escaped(F.coalesce(part["text"], F.lit("")))
    other = part["ref"].isNotNull() & ~F.coalesce(part["type"], F.lit("")).isin("text", *EXPANSION)
    piece = F.when(other, F.concat(F.lit(f"<{OTHER}>"), text)).otherwise(piece)
    tokens = F.when(other, F.lit(0).cast("long")).otherwise(tokens)
    return F.struct(F.coalesce(piece, text).alias("piece"), piece.isNull().alias("is_text"),
                    part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, content) with each turn's string.

    Adds ``formatted``; ``loss``, the spans (start, length) of it that are
    learned, which are the texts of assistant turns; ``attachments`` (type,
    ref, tokens) in the order of their placeholders; and ``expanded_tokens``,
    their sum.  Null content, roles and texts are empty; a part of unknown
    type counts as text, or as an attachment of 0 tokens, followed by its text,
    if it has a ref.  Repeated turns stay.  Columns with the added names
    are replaced, others stay.
    """
    head = F.concat(F.lit("<turn "), escaped(F.coalesce("role", F.lit(""))), F.lit(">"))
    content = F.coalesce("content", F.array().cast(f"array<{PART}>"))
    step = F.struct(F.length(head).cast("long").alias("at"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))

    def advance(done: Column, part: Column) -> Column:
        size = F.length(part["piece"]).cast("long")
        span = F.array(F.struct(done["at"].alias("start"), size.alias("length")))
        return F.struct((done["at"] + size).alias("at"),
                        F.when(part["is_text"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    turns = turns.withColumn("_parts", F.transform(content, _visited))
    attached = F.transform(F.filter("_parts", lambda p: ~p["is_text"]),
                           lambda p: F.struct(p["type"], p["ref"], p["tokens"]))
    return turns.withColumns({
        "formatted": F.concat(head, F.array_join(F.transform("_parts", lambda p: p["piece"]), ""), F.lit("</turn>\n")),
        "loss": F.when(F.col("role") == "assistant", F.aggregate("_parts", step, advance)["spans"])
        .otherwise(step["spans"]),
        "attachments": attached,
        "expanded_tokens": F.aggregate("_parts", F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))),
    }).drop("_parts")


_TURN = re.compile(r"(?s)<turn ([^>]*)>(.*)</turn>\n")
_PLACEHOLDER = re.compile("|".join(f"<{kind}>" for kind in [*EXPANSION, OTHER]))

DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, expanded_tokens long")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row a conversation, from the strings that ``format_turns`` made.

    ``turns_sha256`` digests the role and text of every turn as parsed from
    the string, ``loss_sha256`` all learned text.  Turns pass in order through
    running digests, so memory does not grow with a conversation.  Turns with
    equal numbers are ordered by their strings; null ids form one conversation.
    """
    rows = (formatted.select("conv_id", "turn", "formatted", "loss", "expanded_tokens")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for part in range(0, batch.num_rows, 256)
                 for row in batch.slice(part, 256).to_pylist())
        done = []
        for conv_id, own in groupby(turns, key=lambda row: row["conv_id"]):
            whole, learned = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = tokens = 0
            for row in own:
                text = row["formatted"]
                role, content = _TURN.fullmatch(text).groups()
                whole.update(f"{unescape(role)}\n{unescape(_PLACEHOLDER.sub('', content))}\n".encode())
                for span in row["loss"]:
                    part = unescape(text[span["start"] : span["start"] + span["length"]])
                    learned.update(part.encode())
                    loss_chars += len(part)
                n, chars, tokens = n + 1, chars + len(text), tokens + row["expanded_tokens"]
            done.append((conv_id, n, whole.hexdigest(), loss_chars, learned.hexdigest(), chars, tokens))
            if len(done) == 1000:
                yield _batch(done)
                done = []
        yield _batch(done)

    return rows.mapInArrow(digested, DIGESTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = [x.split()[0] for x in DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def text_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the text as the only part of ``content``."""
    part = F.struct(F.lit("text"), "text", *[F.lit(None)] * 5).cast(PART)
    return turns.select("conv_id", "turn", "role", F.array(part).alias("content"))

"""Drop lines whose template recurs across documents.

Lines are cut at line breaks and sentence ends and parsed down a tree of fixed depth: the first
level is the number of tokens, the next ones are the leading tokens, with fields that hold digits
generalised. Lines that reach the same leaf share a template if all their other tokens but such
fields agree too. A template found in three or more different texts, and in one of 100,000 texts of a
larger corpus, is boilerplate: it stays in one of them and goes elsewhere. So do passages that fewer
texts share, if their lines add up to more than 50 words; shorter matches of few texts can be chance. A text that is a near-copy of another one keeps what it
shares with it, so that the removal of near-duplicates still sees the two as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from llm.words import ALPHANUMERIC, byte_classes, mix, sequence_hashes, shingle_hashes, span_hashes, text_slices, word_spans

#: Levels of leading tokens below the token count.
DEPTH = 8
#: Shorter lines say too little to be called boilerplate when only a sentence end cuts them off.
SENTENCE_TOKENS = 5
#: Lines have to be in this many texts, and in this share of all, to go whatever is around them.
COMMON_TEXTS, COMMON_SHARE = 3, 1e-5
#: Adjacent lines that fewer texts share have to add up to more tokens than this.
PASSAGE_TOKENS = 50
#: Texts are near-copies if they share this much of their runs of SHINGLE words.
SIMILARITY = 0.8
SHINGLE = 5
#: Texts are compared by all their runs of words up to this number, longer ones by a sample of about half of it or more.
SKETCH = 256

_TOKENS = byte_classes(b" \t\r\n\v\f", fold_case=False)
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
_FIELD = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def line_templates(data: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """For every line of a slice of texts: its row, byte range, number of tokens and template."""
    starts, ends, owner = word_spans(data, rows, _TOKENS)
    if not len(starts):
        return {name: np.empty(0, np.int64) for name in ("row", "start", "end", "tokens")} | {
            "template": np.empty(0, np.uint64), "whole": np.empty(0, bool)
        }
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    new_row = np.concatenate([[True], owner[1:] != owner[:-1]])
    new_line = new_row | np.concatenate([[True], breaks[starts[1:]] != breaks[starts[:-1]]])
    cut = new_line | np.concatenate([[True], _STOP[data[ends[:-1] - 1]]])
    first = np.flatnonzero(cut)
    last = np.concatenate([first[1:], [len(starts)]])
    tokens = last - first

    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    field = digits[ends] > digits[starts]
    words = span_hashes(data, starts, ends, _TOKENS)
    constants = np.concatenate([[0], np.cumsum(~field)])
    # Where all leading tokens are fields, nothing tells templates apart: such lines stand for themselves.
    general = constants[np.minimum(first + DEPTH, last)] > constants[first]
    template = tokens.astype(np.uint64)
    for level in range(DEPTH):
        at = np.minimum(first + level, len(words) - 1)
        word = np.where(general & field[at], _FIELD, words[at])
        template = template * _STEP + np.where(tokens > level, word, np.uint64(0))
    # Lines of one leaf are compared in full, as many sentences begin alike.
    fixed = np.where(np.repeat(general, tokens) & field, _FIELD, words)
    template = template * _STEP + sequence_hashes(fixed, first, last)
    # A line between two breaks counts at any length, a sentence within a line from a few tokens on.
    ends_line = np.concatenate([new_line[first[1:]], [True]])
    return {
        "row": owner[first], "start": starts[first], "end": ends[last - 1], "tokens": tokens,
        "template": mix(template), "whole": new_line[first] & ends_line,
    }


def _template_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text key, template) of every line that can be boilerplate."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for row, data, rows in text_slices(batch.column(1)):
            lines = line_templates(data, rows)
            kept = lines["whole"] | (lines["tokens"] >= SENTENCE_TOKENS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[lines["row"][kept] + row]), pa.array(lines["template"][kept].view(np.int64))],
                names=["text_key", "template"],
            )


def recurring_lines(lines: dict[str, np.ndarray], templates: np.ndarray, homes: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether it recurs, the text it stays in) for each line of one text.

    `templates` recur and stay in the texts `homes`; those marked in `rare` are in few texts and
    count only as part of a passage. Lines too short to be compared and lines of more texts don't
    part a passage, nor do they make it longer.
    """
    order = np.argsort(templates)
    own = lines["template"].view(np.int64)
    at = order[np.minimum(np.searchsorted(templates, own, sorter=order), len(order) - 1)]
    compared = lines["whole"] | (lines["tokens"] >= SENTENCE_TOKENS)
    found = compared & (templates[at] == own)
    home, few = homes[at], found & rare[at]
    passage = np.cumsum(compared & ~found)[few]  # a line of this text alone ends a passage
    if len(passage):
        other = home[few]
        new = np.concatenate([[True], (passage[1:] != passage[:-1]) | (other[1:] != other[:-1])])
        number = np.cumsum(new) - 1
        found[few] = np.bincount(number, lines["tokens"][few])[number] > PASSAGE_TOKENS
    return found, home


def text_sketches(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, values): for each text how many low bits are zero in the sampled hashes, then these hashes."""
    starts, ends, owner = word_spans(data, rows, ALPHANUMERIC)
    n = len(rows) - 1
    hashes, owner = shingle_hashes(span_hashes(data, starts, ends, ALPHANUMERIC), owner, n, SHINGLE)
    bits = np.ceil(np.log2(np.maximum(np.bincount(owner, minlength=n) / SKETCH, 1))).astype(np.uint64)
    kept = hashes & ((np.uint64(1) << bits[owner]) - np.uint64(1)) == 0
    hashes, owner = (hashes[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32), owner[kept]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n) + 1)])
    values = np.empty(offsets[-1], np.int32)
    values[offsets[:-1]] = bits
    values[np.arange(len(hashes)) + owner + 1] = hashes
    return offsets, values


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text key, sketch) of every text."""
    for batch in batches:
        for row, data, rows in text_slices(batch.column(1)):
            offsets, values = text_sketches(data, rows)
            sketches = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(rows) - 1), sketches], names=["_other", "_sketch"])


def similarity(runs: np.ndarray, sketch: np.ndarray) -> float:
    """The share of its runs of words, given as hashes, that a text has in common with the text of the sketch."""
    runs = runs[runs & ((np.uint64(1) << np.uint64(sketch[0])) - np.uint64(1)) == 0]
    own, other = np.unique((runs >> np.uint64(32)).astype(np.uint32).view(np.int32)), np.unique(sketch[1:])
    shared = len(np.intersect1d(own, other, assume_unique=True))
    return shared / max(len(own) + len(other) - shared, 1)


def _kept_text(data: np.ndarray, starts: np.ndarray, dropped: np.ndarray) -> str:
    """The text without the dropped lines and the white space that follows them."""
    text = data.tobytes()
    edges = [0, *starts[1:].tolist(), len(text)]
    return b"".join(
        [text[a:b] for a, b, gone in zip(edges, edges[1:], dropped.tolist(), strict=False) if not gone]
    ).rstrip().decode("utf-8", "surrogatepass")


def _ends(lists: pa.Array) -> np.ndarray:
    """Where each list begins and ends in the flattened column."""
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])


def _without_recurring(found: pa.RecordBatch) -> Iterator[tuple[int, str | None]]:
    """(number of dropped lines, what is left) of each text; None if it stays as it is. For the columns see _drop."""
    templates, homes, rare = (part.to_numpy(zero_copy_only=False) for part in found.column(1).flatten().flatten())
    others, sketches = found.column(2).to_numpy(), found.column(3).flatten().to_numpy()
    drop_ends, sketch_ends = _ends(found.column(1)), _ends(found.column(3))
    for row, data, rows in text_slices(found.column(0)):
        n = len(rows) - 1
        lines = line_templates(data, rows)
        starts, ends, owner = word_spans(data, rows, ALPHANUMERIC)
        runs, owner = shingle_hashes(span_hashes(data, starts, ends, ALPHANUMERIC), owner, n, SHINGLE)
        line_ends, run_ends = (np.searchsorted(rows_of, np.arange(n + 1)) for rows_of in (lines["row"], owner))
        for i in range(n):
            own = {name: part[line_ends[i] : line_ends[i + 1]] for name, part in lines.items()}
            drops = slice(drop_ends[row + i], drop_ends[row + i + 1])
            recurring, home = recurring_lines(own, templates[drops], homes[drops], rare[drops])
            in_other = recurring & (home == others[row + i])
            if in_other.any():
                sketch = sketches[sketch_ends[row + i] : sketch_ends[row + i + 1]]
                if similarity(runs[run_ends[i] : run_ends[i + 1]], sketch) >= SIMILARITY:
                    recurring &= ~in_other
            changed = recurring.any()
            yield int(recurring.sum()), _kept_text(data[rows[i] : rows[i + 1]], own["start"] - rows[i], recurring) if changed else None


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: text, its templates that stay in other texts (see recurring_lines), the text that most of them stay in, its sketch, then all others."""
    for batch in batches:
        texts, counts = batch.column(0), np.zeros(batch.num_rows, np.int64)
        affected = np.flatnonzero(batch.column(1).is_valid().to_numpy(zero_copy_only=False))
        if len(affected):
            dropped, left = zip(*_without_recurring(batch.select(range(4)).take(pa.array(affected))), strict=True)
            counts[affected] = dropped
            texts = pc.replace_with_mask(texts, pa.array(counts > 0), pa.array([text for text in left if text is not None], texts.type))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[4:], texts, pa.array(counts)],
            names=[*batch.schema.names[4:], batch.schema.names[0], "dropped_lines"],
        )


def drop_recurring_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace `text` by the text without recurring lines and add dropped_lines, their number.

    Equal texts count as one, so copies of a document lose nothing to each other. Near-copies of
    another text keep the lines that stay in it. Any other text loses its recurring lines however
    many they are, and is empty if it has no others. NULL, empty and blank texts have no lines and
    stay. A column named dropped_lines is replaced.
    """
    others = [name for name in documents.columns if name.lower() not in (text.lower(), "dropped_lines")]
    keyed = documents.withColumn("_text_key", F.xxhash64(text))
    found = keyed.where(F.col(text).isNotNull()).select("_text_key", text)
    # As no column can be NULL, both uses of the lines plan the same exchange, and Spark makes it once.
    lines = found.mapInArrow(_template_rows, "text_key bigint NOT NULL, template bigint NOT NULL").distinct()
    common = max(COMMON_TEXTS, COMMON_SHARE * documents.count())
    recurring = (
        lines.groupBy("template").agg(F.min("text_key").alias("stays_in"), F.count("*").alias("texts"))
        .where("texts > 1").select("template", "stays_in", (F.col("texts") < common).alias("rare"))
    )
    drops = (
        lines.join(recurring, "template")
        .where("text_key <> stays_in")
        .groupBy(F.col("text_key").alias("_text_key"))
        .agg(  # no more than the lines of one text
            F.collect_list(F.struct("template", "stays_in", "rare")).alias("_templates"), F.mode("stays_in").alias("_other")
        )
    )
    sketches = found.mapInArrow(_sketch_rows, "_other bigint, _sketch array<int>").dropDuplicates(["_other"])
    # Many texts can share their lines with the same one. Spark splits such a key only if both sides
    # are shuffled right before the join, which the new column sees to.
    sketches = sketches.select(F.bitwise_not("_other").alias("_turned"), "_sketch")
    drops = drops.withColumn("_turned", F.bitwise_not("_other")).join(sketches, "_turned")
    joined = keyed.join(drops, "_text_key", "left").select(text, "_templates", "_other", "_sketch", *others)
    schema = documents.select(*others, text).withColumn("dropped_lines", F.lit(0).cast("bigint")).schema
    return joined.mapInArrow(_drop, schema).select(
        *[name for name in documents.columns if name.lower() != "dropped_lines"], "dropped_lines"
    )

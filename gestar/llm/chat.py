"""Chat formatting at the level of tokens.

A turn becomes ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. The three marks
are reserved ids above the vocabulary, spliced between segments that are encoded
each on its own, so no content can produce them. Control strings within a
content are escaped as well, so that the conversation written out as text can
be read back just as safely. A conversation's loss mask is a list of token
ranges, found by prefix sums of the segments' lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestar.llm.tokens import encoder, tokenizer_folder

#: Reserved ids; the vocabulary and its end-of-text token lie below.
MARKS = {"<|turn|>": 50300, "<|text|>": 50301, "<|end|>": 50302}
TURN, TEXT, END = MARKS.values()
#: Strings that this or another common chat template gives a meaning.
CONTROL = [*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_RESTS = "|".join(f"(?<={re.escape(c[0])})\\\\*{re.escape(c[1:])}" for c in CONTROL)
_PLAIN = re.compile(_RESTS)
_ESCAPED = re.compile(_RESTS.replace("\\\\*", "\\\\+"))


def escape(text: str) -> str:
    """Put one backslash behind the first character of each control string, also where some stand there already."""
    return _PLAIN.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


_TURNS = "conv_id long, position long, start long, loss_start long, loss_end long, ids binary, formatted string"


def format_turns(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """One row for each turn: its ``position`` in the conversation, ``ids`` (little-endian unsigned 32-bit), the token range
    ``[loss_start, loss_end)`` to train on, counted like ``start`` from the conversation's first token, and the turn as text.

    ``turns`` has conv_id, turn, role and text. Turns go by number, NULL first;
    equal numbers go by role and text. NULL roles and texts count as empty, and
    repeated rows are turns of their own. Only an assistant's text is trained
    on; other turns have an empty range. A conversation may have any length:
    its turns pass through one task one by one and are never held together.
    """
    folder = tokenizer_folder(tokenizers)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, position, start = None, 0, 0
        for batch in batches:
            rows = batch.to_pylist()
            roles, texts = [escape(r["role"] or "") for r in rows], [escape(r["text"] or "") for r in rows]
            coded = encoder(folder).encode_all(roles + texts)
            out = []
            for r, role, text, role_ids, text_ids in zip(rows, roles, texts, coded, coded[len(rows):]):
                if conv != (r["conv_id"],):
                    conv, position, start = (r["conv_id"],), 0, 0
                ids = np.concatenate([[TURN], role_ids, [TEXT], text_ids, [END]]).astype("<u4")
                first = start + len(role_ids) + 2
                last = first + (len(text_ids) if r["role"] == "assistant" else 0)
                out.append((r["conv_id"], position, start, first, last, ids.tobytes(), f"<|turn|>{role}<|text|>{text}<|end|>"))
                position, start = position + 1, start + len(ids)
            if out:
                types = [pa.int64()] * 5 + [pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [f.split()[0] for f in _TURNS.split(", ")])

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(each, _TURNS)


_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digests(formatted: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """What each conversation says, read back from its ids and loss ranges: turns, trained text and their checksums."""
    folder = tokenizer_folder(tokenizers)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(folder).encoding.decode
        conv = None

        def row() -> list:
            return [conv[0], n, said.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if conv != (r["conv_id"],):
                    if conv:
                        out.append(row())
                    conv, n, loss_chars, chars, said, loss = (r["conv_id"],), 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                ids = np.frombuffer(r["ids"], "<u4")
                text_at = int(np.flatnonzero(ids == TEXT)[0])
                role, text = (unescape(decode(part.tolist())) for part in (ids[1:text_at], ids[text_at + 1:-1]))
                trained = unescape(decode(ids[r["loss_start"] - r["start"]:r["loss_end"] - r["start"]].tolist()))
                said.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + len(r["formatted"])
            yield record(out)
        if conv:
            yield record([row()])

    def record(rows: list[list]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], [f.split()[0] for f in _DIGEST.split(", ")])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(each, _DIGEST)

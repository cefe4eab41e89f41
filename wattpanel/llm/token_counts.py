"""Count the tokens of each section of a document, with the document encoded once as a whole.

Encoding sections on their own would cut tokens at their borders. Here each token of the whole text has
its span of characters, which is matched with the spans of the sections.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.llm.words import text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def _allocate(token_ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. `borders` are the sections' ends; the sections leave no gap."""
    starts = np.concatenate([[0], token_ends[:-1]])
    section = np.searchsorted(borders, starts, "right")
    if rule == "largest":
        last = np.searchsorted(borders, token_ends - 1, "right")
        for t in np.flatnonzero(last > section):
            cuts = np.concatenate([[starts[t]], borders[section[t] : last[t]], [token_ends[t]]])
            section[t] += int(np.argmax(np.diff(cuts)))
    return np.bincount(section, minlength=len(borders))


def count_section_tokens(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "first") -> DataFrame:
    """Tokens of every line of every document: `doc_id`, `section` (from 0), `start` and `length` in
    characters, and `tokens`.

    A section is a line with its line feed. `ranks` is the path of a byte-level BPE rank file that every
    worker can read. A token across a border counts for the section of its first byte (`first`) or for
    that with most of its bytes, of equal ones the earlier (`largest`), so a document's counts add up to its
    tokens. A null or empty text has no section. Every row is a document of its own."""
    if rule not in ("first", "largest"):
        raise ValueError(f"unknown rule {rule!r}")

    def count(batches):
        for batch in batches:
            encoding, sizes = _encoding(ranks)
            data, offsets = text_bytes(batch.column(1))
            out = {k: [] for k in ("row", "section", "start", "length", "tokens")}
            for row in np.flatnonzero(np.diff(offsets)).tolist():
                text = data[offsets[row] : offsets[row + 1]]
                ids = encoding.encode_to_numpy(text.tobytes().decode(), disallowed_special=())
                borders = np.union1d(np.flatnonzero(text == 10) + 1, [len(text)])
                letters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[np.concatenate([[0], borders])]
                out["row"].append(np.full(len(borders), row))
                out["section"].append(np.arange(len(borders)))
                out["start"].append(letters[:-1])
                out["length"].append(np.diff(letters))
                out["tokens"].append(_allocate(np.cumsum(sizes[ids]), borders, rule))
            columns = {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()}
            owner = batch.column(0).take(pa.array(columns.pop("row")))
            yield pa.RecordBatch.from_pydict({"doc_id": owner, **columns})

    schema = "doc_id long, section long, start long, length long, tokens long"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(count, schema)

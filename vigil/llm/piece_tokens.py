"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as single characters.  An agenda holds every two neighbouring symbols that a piece
joins; the pair of the best score merges first, the leftmost of equals, and brings its new
neighbours onto the agenda.  Characters without a piece become their UTF-8 bytes.

Merges never cross two characters that stand side by side in no piece, so a text is cut there and
the parts are remembered.  After each Arrow batch the sentencepiece library encodes and decodes the
parts that were new in it; a difference stops the job, since a corpus whose ids differ from the
library's is of no use to a model.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import send_few_texts, worker_state

#: How pieces write a space; in a text it is one.
SPACE = "▁"
#: Parts of texts whose ids a worker keeps before it starts afresh.
CACHE_PARTS = 900_000


class PieceTokenizer(dict[str, bytes]):
    """Ids of a merge-type model that neither normalises texts nor knows symbols of its user.

    Holds the parts met so far with their ids.  Other models are refused by the comparison with the library.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        self.end = library.eos_id()
        self.surfaces: list[bytes] = []
        self.ids_of: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        for k in range(library.vocab_size()):
            piece = library.id_to_piece(k)
            if library.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(k) or library.is_unknown(k):
                self.surfaces.append(b"")
            else:
                self.ids_of[piece := piece.replace(SPACE, " ")] = k
                self.surfaces.append(piece.encode())
        order = {score: k for k, score in enumerate(sorted({-library.get_score(k) for k in self.ids_of.values()}))}
        self.ranks = {piece: order[-library.get_score(k)] for piece, k in self.ids_of.items()}
        self.letters = ""  # those of the vocabulary, if its pieces join them to no other characters
        self.cut = self.cutter().findall
        self.new: list[str] = []

    def cutter(self) -> re.Pattern[str]:
        """Cuts texts before spaces and, if no piece joins letters to other characters, around words too."""
        pairs = {piece[k : k + 2] for piece in self.ids_of for k in range(len(piece) - 1)}
        if any(b == " " != a or "\n" in (a, b) for a, b in pairs):
            raise ValueError("pieces that hold a line end, or a space behind another character, are not supported")
        if any(a != " " and a.isalpha() != b.isalpha() for a, b in pairs):
            return re.compile(" *[^ ]+| +")
        self.letters = letters = "".join(sorted({c for piece in self.ids_of for c in piece if c.isalpha()}))
        return re.compile(f" *[{letters}]+| *[^ {letters}]+| +")

    def merge(self, part: str) -> bytes:
        """The ids of a part, by merging neighbours in the order of their scores."""
        rank, last = self.ranks.get, len(part)
        ends = list(range(1, last + 2))  # where the symbol that starts here ends; 0 once it is merged away
        starts = list(range(-1, last))  # where the symbol that ends here starts
        size = last + 1
        agenda = [(found * size + k) * size + k + 2 for k in range(last - 1) if (found := rank(part[k : k + 2])) is not None]
        heapify(agenda)
        while agenda:
            left, right = divmod(heappop(agenda), size)
            left %= size
            middle = ends[left]
            if not middle or ends[middle] != right:
                continue  # one of the two has merged with another neighbour
            ends[left], ends[middle], starts[right] = right, 0, left
            if left and (found := rank(part[(before := starts[left]) : right])) is not None:
                heappush(agenda, (found * size + before) * size + right)
            if right < last and (found := rank(part[left : (after := ends[right])])) is not None:
                heappush(agenda, (found * size + left) * size + after)
        ids, at = [], 0
        while at < last:
            symbol = part[at : (at := ends[at])]
            if (known := self.ids_of.get(symbol)) is not None:
                ids.append(known)
            else:
                ids += map(self.byte_ids.__getitem__, symbol.encode())
        return array("i", ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        self.new.append(part)
        ids = self[part] = self.merge(part)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text without an end id, as 32-bit numbers; none for a null or empty text."""
        return b"".join(map(self.__getitem__, self.cut(" " + text.replace(SPACE, " ")))) if text else b""

    def check(self) -> None:
        """Compare what is new since the last check with the library, both ways, one part in a line."""
        first, line_end = array("i", [self.ids_of[" "]]).tobytes(), array("i", [self.byte_ids[10]]).tobytes()
        own = array("i", first + line_end + line_end.join(map(self.__getitem__, self.new))).tolist()
        lines = "\n" + "\n".join(self.new)
        if own != self.library.encode(lines) or not self.decode(own) == self.library.decode(own) == lines:
            raise ValueError("this model's ids differ from the sentencepiece library's")
        self.new.clear()
        if len(self) > CACHE_PARTS:
            self.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for; the space before the first word is not part of it."""
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (with the end id last) and ``decoded``, the text that they stand for, to every row.

    Null and empty texts get the end id alone and ''.  Columns of those two names are replaced.
    Repeated rows each get their ids.
    """
    send_few_texts(docs.sparkSession, 1_000)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = worker_state(model_path, lambda: PieceTokenizer(model_path))
        end = array("i", [tokenizer.end]).tobytes()
        encoded = [tokenizer.encode(text) + end for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
        decoded = [tokenizer.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        tokenizer.check()
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())], ["ids", "decoded"])

    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*kept, encode(text).alias("_encoded")).select(*kept, "_encoded.*")

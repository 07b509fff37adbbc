"""SentencePiece BPE encoding and decoding with a merge-type prefix table.

In byte-pair encoding every prefix of a text has one encoding, so it has one
last token.  A table of those last tokens is filled from left to right: an
automaton lists the vocabulary pieces that end at a position, and the right one
is the piece that stays next to the last token of the prefix before it when the
two are encoded together.  Walking the table from the end recovers the ids.
The work is linear in the text's length, however long a "word" is.

No piece has a space after another character, so the table is built per word,
and a word met before costs one dictionary lookup.
"""

from __future__ import annotations

import os
import re
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskgraph.llm.arrow_batches import map_texts, sent_to_tasks

SPACE = "▁"
# Words remembered per Python worker, twice over; about 200 MB at most.
REMEMBERED_WORDS = 300_000
# Longer words are encoded anew each time, so that memory stays bounded.
LONGEST_REMEMBERED = 64


class _Words(dict):
    """Encodings by word, made when first asked for.  When full, it sets its words
    aside and takes back those that are met again, so common ones stay."""

    def __init__(self, make):
        super().__init__()
        self.make = make
        self.aside: dict = {}

    def __missing__(self, word):
        value = self.aside.get(word) or self.make(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = value
        return value

    def trim(self):
        if len(self) > REMEMBERED_WORDS:
            self.aside = dict(self)
            self.clear()


class PieceEncoder:
    """Encodes as the sentencepiece library does with a BPE model with byte fallback.

    The model must leave texts as they are (identity normalisation) and put one
    space before them; its pieces for runs of spaces must have one score, below
    all others.  Other models are refused.
    """

    # Made anew in each process.
    OWN = ("apart", "words", "inner", "automaton")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        if (spec.trainer_spec.model_type != 2 or norm.name != "identity" or norm.remove_extra_whitespaces
                or not norm.add_dummy_prefix or spec.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with identity normalisation and a leading space are supported")
        model_pieces = SentencePieceProcessor(model_proto=model)
        size = model_pieces.get_piece_size()
        self.end_id = model_pieces.eos_id()
        self.byte_ids = {}
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        for i in range(size):
            piece = model_pieces.id_to_piece(i)
            if model_pieces.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not (model_pieces.is_control(i) or model_pieces.is_unknown(i)):
                self.ids[piece] = i
                self.rank[piece] = -model_pieces.get_score(i)
        self.pieces = {i: p for p, i in self.ids.items()}
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        runs = [p for p in self.ids if not p.strip(SPACE)]
        self.longest_run = max(map(len, runs), default=0)
        ranks = {self.rank[p] for p in runs if len(p) > 1}
        if (SPACE not in self.ids or len(ranks) > 1 or len(self.byte_ids) != 256
                or any(SPACE in p.lstrip(SPACE) or (p[:2] == SPACE * 2 and p.strip(SPACE)) for p in self.ids)
                or any(self.rank[p] >= min(ranks, default=0) for p in self.ids if len(p) > 1 and p.strip(SPACE))
                or {c for p in self.ids for c in p} - self.ids.keys()):
            raise ValueError("the model's pieces are not of the supported form")
        # The last merge of each piece, and every two characters that are neighbours in a piece.
        self.halves = {p: tuple(self._merged(list(p), stop=2)) for p in self.ids if len(p) > 1 and p.strip(SPACE)}
        self.neighbours = {p[k:k + 2] for p in self.ids for k in range(len(p) - 1)}
        if any(len(h) > 2 or max(self.rank[x] if len(x) > 1 else -1 for x in h) >= self.rank[p]
               for p, h in self.halves.items()):
            raise ValueError("the model's scores do not follow the order of its merges")
        self._reset()

    def _reset(self):
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.words = _Words(partial(self._text_of, SPACE))
        self.inner = _Words(partial(self._text_of, ""))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in self.OWN}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._reset()

    # ------------------------------------------------------------ one word

    def _merged(self, parts: list[str], stop: int = 1) -> list[str]:
        """The merges of byte-pair encoding, best score first, then leftmost."""
        rank = self.rank
        while len(parts) > stop:
            best, at = min((rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when encoded side by side.

        They do not if, at some moment while they grew, the parts that touched
        had a merge of their own that came first.  The moments are visited from
        the last to the first, undoing the later of the two tokens' merges.
        """
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        known = self.apart[left << 32 | right] = self._stay_apart(self.pieces[left], self.pieces[right])
        return known

    def _stay_apart(self, a: str, b: str) -> bool:
        rank, halves = self.rank, self.halves
        until_a = until_b = np.inf
        while True:
            joined = rank.get(a + b)
            if joined is not None and joined < until_a and joined <= until_b:
                return False
            if len(a) > 1 and (len(b) == 1 or rank[a] > rank[b]):
                until_a, a = rank[a], halves[a][1]
            elif len(b) > 1:
                until_b, b = rank[b], halves[b][0]
            else:
                return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word without spaces other than its first character."""
        n = len(word)
        # -1: a character that no piece has; it never merges, nor does the start.
        last = [-1] * (n + 1)
        size = [1] * (n + 1)
        known = self.apart.get
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - length]
                fits = known(before << 32 | token) if before >= 0 else self._whole(token)
                if fits is None:
                    fits = self._compatible(before, token)
                if fits:
                    last[end], size[end] = token, length
        ids: list[int] = []
        while n:
            if last[n] < 0:
                ids += [self.byte_ids[b] for b in reversed(word[n - 1].encode())]
            else:
                ids.append(last[n])
            n -= size[n]
        return ids[::-1]

    def _whole(self, token: int) -> bool:
        """Whether a piece's own text is encoded as that piece."""
        key = -1 - token
        known = self.apart.get(key)
        if known is None:
            piece = self.pieces[token]
            known = self.apart[key] = self._merged(list(piece)) == [piece]
        return known

    # ------------------------------------------------------------ whole texts

    def _cut(self, word: str) -> int:
        """A place where the word falls apart whatever surrounds it: after its first
        line or before its last character, if no piece has those two neighbours."""
        if len(word) > LONGEST_REMEMBERED:
            return 0
        at = word.find("\n") if "\n" in word else len(word) - 1
        at = at or 1
        return at if 0 < at < len(word) and word[at - 1:at + 1] not in self.neighbours else 0

    def _text_of(self, lead: str, word: str) -> tuple[str, str]:
        """Ids in decimal and the text they decode to, of a word after ``lead`` (a space or nothing)."""
        if not (at := self._cut(word)):
            ids = self.word_ids(lead + word)
            return " ".join(map(str, ids)), self._surface(ids)
        (ids, surface), (more, rest) = (self.words if lead else self.inner)[word[:at]], self.inner[word[at:]]
        return f"{ids} {more}", surface + rest

    def _run(self, spaces: int) -> list[int]:
        whole, rest = divmod(spaces, self.longest_run)
        return [self.ids[SPACE * self.longest_run]] * whole + [self.ids[p] for p in self._merged(list(SPACE * rest))]

    def encode(self, text: str | None) -> tuple[str, str]:
        """``(ids, decoded)``: all ids in decimal joined by one space, the end id
        last, and the text that they decode to.  None counts as empty."""
        end = str(self.end_id)
        if not text:
            return end, ""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            units = [self.words[w] for w in words]
        else:
            units, spaces, bare = [], 0, str(self.ids[SPACE])
            for word in [*words, None]:
                if word == "":
                    spaces += 1
                    continue
                ids, surface = self.words[word] if word is not None else ("", "")
                if spaces:
                    # A space that its word leaves alone joins the run before it.
                    joins = ids == bare or ids.startswith(bare + " ")
                    run = self._run(spaces + joins)
                    units.append((" ".join(map(str, run)), " " * (spaces + joins)))
                    if joins:
                        ids, surface = ids[len(bare) + 1:], surface[1:]
                    spaces = 0
                if ids:
                    units.append((ids, surface))
        self.words.trim()
        self.inner.trim()
        return " ".join([u[0] for u in units] + [end]), "".join([u[1] for u in units])[1:]

    def _surface(self, ids: list[int]) -> str:
        """The text of ids, the leading space still there; stray bytes give U+FFFD."""
        if self.bytes_of.keys().isdisjoint(ids):
            return "".join([self.pieces.get(i, "") for i in ids]).replace(SPACE, " ")
        out, raw = [], bytearray()
        for i in [*ids, None]:
            if i in self.bytes_of:
                raw.append(self.bytes_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if i is not None:
                out.append(self.pieces.get(i, "").replace(SPACE, " "))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of any list of ids; end and start ids have none."""
        return re.sub("^ ", "", self._surface(ids))


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def shared_encoder(spark: SparkSession, path: str | None = None):
    """A function that gives the encoder in a task: its size is that of the vocabulary, and
    each Python worker keeps the words it has met from one task to the next."""
    return sent_to_tasks(spark, PieceEncoder(model_bytes(path)))


def encode_texts(docs: DataFrame, text: str = "text", model: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (decimal ids joined by one space, end id included) and ``decoded``.

    Null and empty texts give the end id alone and an empty decoded text.
    Whole texts are encoded, whatever their length; repeated rows give repeated
    results, and an empty table an empty one.
    """
    encoder = shared_encoder(docs.sparkSession, model)
    return map_texts(docs, text, lambda: encoder().encode, "ids string, decoded string", keep)

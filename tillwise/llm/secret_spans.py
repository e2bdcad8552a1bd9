"""Secrets in text: fixed patterns, and values that would be hard to guess.

Besides assignments, access keys and long hexadecimal runs, text in a credential
context ("password is ...", "pwd: ...") may hold a secret of any form. Its value is
cut into words, dates, repeats, keyboard walks and single characters at the least
total guessing cost; a value that stays costly is a secret, a plain word is not. Which
words are common is learned from all documents. A value that an assignment's pattern
holds only in part is judged as a whole.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import saved, table, unused
from tillwise.llm.texts import add_columns

#: Kinds in the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Where people write credentials in prose and settings, with the value as group 1.
CONTEXT = re.compile(
    r"""(?ai:(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_ -]?key|credentials?|\bbearer)["']?(?:\x20+(?:is|was)\b|\x20*[:=]+>?|(?<=bearer))\x20*["']?([^\s"'`]{6,}))"""
)
MARKS = ("pass", "pwd", "secret", "token", "api", "credential", "bearer")

WORD = re.compile(r"[^\W\d_]{3,}")
#: Words of the corpus that a guesser is taken to know, the most frequent ones.
WORDS = 100_000
#: Different words that a task gathers before it hands their counts on.
GATHERED = 200_000
#: Marks that close a sentence or a bracket, not a value.
CLOSING = ".,;:!?)]}>"
#: Rows and columns along which fingers walk, in either direction.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz", "2wsx", "3edc", "4rfv", "5tgb")
STEPS = {(a, b) for row in (*WALKS, *(w[::-1] for w in WALKS)) for a, b in zip(row, row[1:])}
KEYS = sum(map(len, WALKS))
DATE = re.compile(r"(?:(?:19|20)\d\d[-./]?[01]\d[-./]?[0-3]\d|[0-3]?\d[-./]?[01]?\d[-./]?(?:19|20)\d\d|(?:19|20)\d\d)")
DATE_BITS, YEAR_BITS = math.log2(365 * 120), math.log2(120)
PLAIN = str.maketrans("4301$57@", "aeoissta")
#: A value that takes 2^40 guesses withstands an online attack for good.
STRONG_BITS = 40.0


def _run(value: str, start: int, goes_on) -> int:
    end = start + 1
    while end < len(value) and goes_on(value[end - 1], value[end]):
        end += 1
    return end


def _worded(value: str) -> bool:
    """Whether a value is written like words, joined by single marks and perhaps with a number at the end."""
    return all(w.isalpha() and w in (w.lower(), w.upper(), w.capitalize()) for w in re.split("[-_./]", value.rstrip("0123456789")))


def _character_bits(value: str) -> list[float]:
    """What it costs to guess each character on its own.

    In a value written like words each has its own kind's set, otherwise all have the
    set of every character kind in the value.
    """
    sizes = [10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 for c in value]
    if _worded(value):
        return [math.log2(size) + (c.isupper() and i > 0) for i, (c, size) in enumerate(zip(value, sizes))]
    kinds = {(size, size == 26 and c.isupper()) for c, size in zip(value, sizes)}
    return [math.log2(sum(size for size, _ in kinds))] * len(value)


class Guesser:
    """Knows words by their rank from 1, most frequent first, and tells how hard a value is to guess."""

    def __init__(self, words: list[str]) -> None:
        self.words = ahocorasick.Automaton()
        for rank, word in enumerate(words, 1):
            self.words.add_word(word, (len(word), math.log2(rank + 1)))
        self.words.make_automaton()

    def _places(self, text: str, extra: float, found: dict[int, list]) -> None:
        """Adds every known word of a text to those that start at its place: (end, bits)."""
        if len(self.words):
            for last, (size, bits) in self.words.iter(text):
                found.setdefault(last + 1 - size, []).append((last + 1, bits + extra))

    def bits(self, value: str, enough: float = math.inf) -> float:
        """The base-2 logarithm of the guesses that the cheapest segmentation of a value needs.

        The cost of a prefix is the least over the spans that can end it. A pattern that is
        only a part of the value also costs the guess of where it starts and ends. Once no
        prefix costs less than `enough`, neither does the value, and infinity is returned. The time
        grows in proportion to the value's length.
        """
        low = "".join(c.lower()[0] for c in value)  # as long as the value, which lower() may not be
        plain, known = low.translate(PLAIN), {}
        self._places(low, 0, known)
        if plain != low:
            self._places(plain, 1, known)
        capitals = [0, *accumulate(map(str.isupper, value))]
        smalls = [0, *accumulate(map(str.islower, value))]

        def case(i: int, j: int) -> int:
            """What capitals add: little for usual spelling, a bit a character for any other."""
            large = capitals[j] - capitals[i]
            return 0 if not large else 1 if smalls[i] == smalls[j] or large == 1 and value[i].isupper() else j - i

        single, place = _character_bits(value), math.log2(len(value) * (len(value) + 1) / 2 or 1)
        cost = [0.0] + [math.inf] * len(value)
        walked = repeated = reached = 0
        for i, bits in enumerate(single):
            if i > reached:
                return math.inf
            if cost[i] >= enough:
                continue
            spans = [(i + 1, bits)]
            spans += [(j, bits + case(i, j)) for j, bits in known.get(i, ())]
            if i >= walked and (end := _run(low, i, lambda a, b: (a, b) in STEPS)) >= i + 3:
                walked = end
                spans += [(j, math.log2(2 * KEYS * (j - i)) + case(i, j)) for j in range(i + 3, end + 1)]
            if i >= repeated and (end := _run(low, i, lambda a, b: a == b)) >= i + 3:
                repeated = end
                spans += [(j, single[i] + math.log2(j - i) + case(i, j)) for j in range(i + 3, end + 1)]
            if dated := DATE.match(value, i):
                spans.append((dated.end(), YEAR_BITS if dated.end() == i + 4 else DATE_BITS))
            for end, bits in spans:
                total = cost[i] + bits + (place if 1 < end - i < len(value) else 0)
                if total < cost[end]:
                    cost[end] = total
                    if total < enough and end > reached:
                        reached = end
        return cost[-1]


def credentials(text: str) -> Iterator[tuple[int, int]]:
    """Where the values of a text's credential contexts start and end."""
    for m in CONTEXT.finditer(text):
        end = m.start(1) + len(m[1].rstrip(CLOSING))
        if end >= m.start(1) + 6:
            yield m.start(1), end


def own_words(text: str) -> set[str]:
    """A text's different words in lower case, but for those in its credentials, wherever they stand."""
    low = text.lower()
    words = set(WORD.findall(low))
    if any(mark in low for mark in MARKS):
        words.difference_update(*(WORD.findall(text[start:end].lower()) for start, end in credentials(text)))
    return words


def learn_words(docs: DataFrame, size: int = WORDS) -> list[str]:
    """The words found in most documents, from all texts, most frequent first; ties go by the word.

    At most `size` words: of those that as many documents hold, all are taken or none, so
    that no more than the result leaves Spark.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(own_words(text.as_py()))
                if len(found) > GATHERED:
                    yield counted()
                    found.clear()
        yield counted()

    counts = docs.select("text").dropna().mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(counts, "secret-words")
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))  # one row per number of documents
    least = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("upto", upto).where(F.col("upto") <= size).agg(F.min("n")).first()[0]
    found = counts.where(F.col("n") >= F.lit(least)).collect()
    return [r.word for r in sorted(found, key=lambda r: (-r.n, r.word))]


def find_secrets(text: str, guesser: Guesser, strong_bits: float = STRONG_BITS) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every secret of a text, in code points, unsorted."""
    low = text.lower()
    if any(mark in low for mark in MARKS):
        taken = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        yield from (("assign", *span) for span in taken)
        for start, end in credentials(text):
            a, b = taken[i - 1] if (i := bisect_left(taken, (end,))) else (0, 0)  # the last assignment that starts before the end
            if not (a <= start and end <= b) and guesser.bits(text[start:end], strong_bits) >= strong_bits:
                yield "guess", start, end
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def secret_spans(docs: DataFrame, keep: list[str] | None = None, words: list[str] | None = None) -> DataFrame:
    """Adds `secrets`: an array of (start, end, kind) in the order of the text.

    Starts count code points from 0, ends are exclusive. Kinds may overlap. NULL and
    empty texts have none. `words` are those that a guesser knows, most frequent first;
    by default they are learned from the documents.
    """
    words = learn_words(docs) if words is None else words

    def prepare():
        guesser = Guesser(words)

        def find(text: str):
            found = sorted((start, KINDS.index(kind), end) for kind, start, end in find_secrets(text, guesser))
            return ([{"start": start, "end": end, "kind": KINDS[kind]} for start, kind, end in found],)

        return find

    return add_columns(docs, "text", "secrets array<struct<start: int, end: int, kind: string>>", prepare, keep)


def redact(docs: DataFrame, mark: str = "[secret]", words: list[str] | None = None) -> DataFrame:
    """The documents with every secret replaced by a mark; n_chars follows the text. For `words` see `secret_spans`."""
    words = learn_words(docs) if words is None else words

    def prepare():
        guesser = Guesser(words)

        def clean(text: str):
            parts, done = [], 0
            for start, end in sorted((start, end) for _, start, end in find_secrets(text, guesser)):
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            return ("".join([*parts, text[done:]]),)

        return clean

    added = unused(docs, "_clean")
    cleaned = add_columns(docs, "text", f"{added} string", prepare)
    text = F.when(F.col("text").isNotNull(), F.col(added))
    changes = {"text": text} | ({"n_chars": F.when(F.col("n_chars").isNotNull(), F.length(text)).cast("long")} if "n_chars" in docs.columns else {})
    return cleaned.withColumns(changes).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_spans(table(spark, sf_dir, "documents"), keep=["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )

"""Text probabilities by a Katz back-off bigram model of the corpus itself.

Every word of the training texts has its own counts and back-off weight, however rare it is.
Bigram counts up to ``DISCOUNTED`` are discounted by Good-Turing; what this frees goes to
unseen bigrams in proportion to the unigrams, with weights that make every history sum to one.

The tables of words and bigrams are spread over parts by hash and never meet in one place.
Documents are packed into blocks. A block asks for each of its different bigrams once, however
often it occurs there, and gets its count back. A bigram lies in the part of its follower, so
that this part also counts the follower; those of frequent words are dealt over all parts. Only
bigrams that no training text has need the weight of their history, from a second table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.scratch import Scratch
from sitepulse.llm.words import U64, Words, mix, slices

DISCOUNTED = 5
#: Tokens for each part of the n-gram table, and for each packed block of documents.
PART_TOKENS = 1_200_000
BLOCK_TOKENS = 1_000_000
#: A row's number in its block fits into 16 bits.
BLOCK_ROWS = 15_000
END = mix(np.array([0x656E64], U64))[0]


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each row's last, and the row's number of tokens."""
    words = Words(column)
    return np.insert(words.hashes, words.first[1:], END), words.counts + 1


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n, uses): occurrences in the training texts, and in all texts, of a table with
    _text and _train."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            found = []
            for batch in slices(whole, "_text"):
                hashes, lengths = _tokens(batch.column("_text"))
                words, place, uses = np.unique(hashes, return_inverse=True, return_counts=True)
                found.append((words, np.bincount(place, np.repeat(np.array(batch.column("_train"), bool), lengths), len(words)), uses))
            if found:
                words, place = np.unique(np.concatenate([w for w, _, _ in found]), return_inverse=True)
                sums = [np.bincount(place, np.concatenate([f[i] for f in found])).astype(np.int64) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, sums)], names=["word", "n", "uses"])

    found = documents.select("_text", "_train").mapInArrow(run, "word long, n long, uses long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


@dataclass
class Unigrams:
    """Sums over all words, and the words so frequent that their bigrams are dealt over all
    parts, with their counts."""

    tokens: int
    types: int
    once: int
    twice: int
    parts: int
    frequent: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        # Good-Turing's mass of new words, spread over Chao's estimate of how many there are.
        self.new_mass = min(0.5, max(self.once, 0.5) / max(1, self.tokens))
        self.new_words = max(1.0, self.once**2 / (2 * max(1, self.twice)))
        #: A seen word's probability is its count times this.
        self.each = (1 - self.new_mass) / max(1, self.tokens)

    def place(self, words: np.ndarray) -> np.ndarray:
        """Number of each word among the frequent ones, or -1."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, at, -1)

    def log_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(np.where(counts > 0, counts * self.each, self.new_mass / self.new_words))

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.types + 1)))


def unigrams(counts: DataFrame) -> Unigrams:
    seen = lambda condition: F.coalesce(F.sum(F.expr(condition).cast("long")), F.lit(0))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    tokens, uses, types, once, twice = counts.agg(total("n"), total("uses"), seen("n > 0"), seen("n = 1"), seen("n = 2")).first()
    parts = max(8, -(-uses // PART_TOKENS))
    # There are at most twice as many as parts, and no other word fills half a part.
    top = counts.filter(F.col("uses") * 2 * parts >= uses).toArrow()
    words = top["word"].to_numpy().view(U64)
    order = np.argsort(words)
    return Unigrams(tokens, types, once, twice, parts, words[order], top["n"].to_numpy()[order])


#: part: of a table; block: of documents, or -1; kind: what the arrays a to d hold; start:
#: number of the first bigram in its block.
PACKED = "part int, block long, kind int, start int, a binary, b binary, c binary, d binary"
#: ROWS: documents, then the rows of all tokens in the order of bigrams, tokens per bigram.
#: BIGRAMS: followers, bigrams of each, histories, occurrences in training texts.
#: COUNTS: counts of the followers, bigrams of each, counts of the bigrams.
#: HISTORIES: histories of seen bigrams, counts of the bigrams, counts of their followers.
#: UNSEEN: histories of unseen bigrams, their numbers in their blocks, the blocks.
#: FREQUENT_HISTORIES: numbers of frequent words, their facts (see backoff_weights).
#: FREQUENT_UNSEEN: numbers of unseen bigrams, numbers of the frequent words before them.
#: BACKOFFS: numbers of unseen bigrams, logarithms of what their histories leave them.
#: SPECTRUM: how many bigrams occur 0, 1, 2, ... times.
ROWS, BIGRAMS, COUNTS, HISTORIES, UNSEEN, FREQUENT_HISTORIES, FREQUENT_UNSEEN, BACKOFFS, SPECTRUM = range(9)


def _press(array: np.ndarray) -> bytes:
    """An array, compressed with all first bytes before all second ones and so on, as most
    numbers are small."""
    planes = np.ascontiguousarray(np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpress(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of part, block, kind, start and up to four arrays."""
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
    whole = [(*r[:4], *[x if isinstance(x, bytes) else _press(x) for x in r[4:]], *[b""] * (8 - len(r))) for r in rows]
    columns = zip(*whole) if whole else [[]] * 8
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["part", "block", "kind", "start", "a", "b", "c", "d"])


def _arrays(table: pa.Table, kind: int, **types) -> tuple[pa.Table, list[np.ndarray], np.ndarray]:
    """Rows of a kind, their arrays put together, and the lengths of the last of these."""
    rows = table.filter(np.asarray(table["kind"]) == kind)
    out, lengths = [], np.zeros(0, np.int64)
    for name, t in types.items():
        found = [_unpress(x, t) for x in rows[name].to_pylist()]
        lengths = np.array([len(x) for x in found], np.int64)
        out.append(np.concatenate([np.zeros(0, t), *found]))
    return rows, out, lengths


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], 0)
    return np.flatnonzero(new)


def _deal(unigrams):
    """Documents to blocks, and the blocks' different bigrams to parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, block, waiting, tokens, rows = unigrams.value, TaskContext.get().partitionId() << 24, [], 0, 0
        parts = U64(u.parts)

        def flush() -> pa.RecordBatch:
            nonlocal block, waiting, tokens, rows
            hashes, lengths = np.concatenate([h for h, _, _ in waiting]), np.concatenate([n for _, n, _ in waiting])
            whole = pa.Table.from_batches([b for _, _, b in waiting])
            owner = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
            words, follower = np.unique(hashes, return_inverse=True)
            history = np.concatenate([[np.searchsorted(words, END)], follower[:-1]])
            spread = (u.place(words) >= 0)[follower]
            part = (words % parts).astype(np.int64)[follower]
            part[spread] = (mix(words[history[spread]] + hashes[spread]) % parts).astype(np.int64)
            key = (part * len(words) + follower) * len(words) + history
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            first = _starts(key)
            times = np.diff(first, append=len(key)).astype(np.uint32)
            train = np.add.reduceat(np.array(whole.column("_train"), bool)[owner], first, dtype=np.uint32)
            rest, history = np.divmod(key[first], len(words))
            run = _starts(rest)
            part, follower = np.divmod(rest[run], len(words))
            sizes = np.diff(run, append=len(rest)).astype(np.uint32)
            facts = whole.drop_columns(["_text", "_train"]).append_column("_tokens", pa.array(lengths))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, facts.schema) as writer:
                writer.write_table(facts)
            out = [(int(block % u.parts), block, ROWS, 0, sink.getvalue().to_pybytes(), owner, times)]
            edges, run = np.append(_starts(part), len(part)), np.append(run, len(rest))
            for i, j in zip(edges[:-1], edges[1:]):
                a, b = run[i], run[j]
                out.append((int(part[i]), block, BIGRAMS, int(a), words[follower[i:j]], sizes[i:j], words[history[a:b]], train[a:b]))
            block, waiting, tokens, rows = block + 1, [], 0, 0
            return _packed(out)

        for whole in batches:
            for batch in slices(whole, "_text"):
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    piece = batch.slice(at, BLOCK_ROWS)
                    hashes, lengths = _tokens(piece.column("_text"))
                    if waiting and rows + len(lengths) > BLOCK_ROWS:
                        yield flush()
                    waiting.append((hashes, lengths, piece))
                    tokens, rows = tokens + len(hashes), rows + len(lengths)
                    if tokens >= BLOCK_TOKENS:
                        yield flush()
        if waiting:
            yield flush()

    return run


def _count(unigrams):
    """One part of the tables: adds up its words and bigrams and answers the blocks."""

    def run(table: pa.Table) -> pa.Table:
        u, part = unigrams.value, table["part"][0].as_py()
        parts = U64(u.parts)
        kept = table.filter(np.asarray(table["kind"]) == ROWS)
        asked, (words, sizes), runs = _arrays(table, BIGRAMS, a=U64, b=np.uint32)
        _, (histories, train), lengths = _arrays(table, BIGRAMS, c=U64, d=np.uint32)
        if not len(words):
            return kept
        # Followers, by their bigrams; the counts of frequent ones are known.
        different, place = np.unique(words, return_inverse=True)
        run_train = np.add.reduceat(train.astype(np.int64), np.cumsum(sizes, dtype=np.int64) - sizes)
        known = u.place(different)
        counts = np.bincount(place, run_train, len(different)).astype(np.int64)
        counts[known >= 0] = u.counts[known[known >= 0]]
        of_word = counts[place]
        follower = np.repeat(place, sizes)

        _, first, place = np.unique(mix(histories) + different[follower], return_index=True, return_inverse=True)
        bigrams = np.bincount(place, train, len(first)).astype(np.int64)
        of_bigram = bigrams[place]
        out = [(part, -1, SPECTRUM, 0, np.bincount(np.minimum(bigrams, DISCOUNTED + 2), minlength=DISCOUNTED + 3).astype(np.int64))]

        first, bigrams = first[bigrams > 0], bigrams[bigrams > 0]
        before, after = histories[first], counts[follower[first]]
        frequent = u.place(before)
        some = frequent >= 0
        if some.any():
            numbers, at = np.unique(frequent[some], return_inverse=True)
            facts = _facts(at, bigrams[some], after[some] * u.each, len(numbers))
            out.append((part, -1, FREQUENT_HISTORIES, 0, numbers.astype(np.int32), facts.ravel()))
        out += _by_part(before[~some], parts, HISTORIES, bigrams[~some], after[~some])

        unseen = np.flatnonzero(of_bigram == 0)
        ends = np.cumsum(lengths)
        message = np.searchsorted(ends, unseen, "right")
        number = (unseen - (ends - lengths)[message] + np.array(asked["start"], np.int64)[message]).astype(np.int32)
        blocks = np.array(asked["block"], np.int64)
        before = histories[unseen]
        frequent = u.place(before)
        some = frequent >= 0
        out += _by_part(before[~some], parts, UNSEEN, number[~some], blocks[message[~some]])
        number, frequent, message = number[some], frequent[some].astype(np.int32), message[some]
        edges = np.append(_starts(message), len(message)) if len(message) else []
        out += [(part, int(blocks[message[i]]), FREQUENT_UNSEEN, 0, number[i:j], frequent[i:j]) for i, j in zip(edges[:-1], edges[1:])]

        run_ends = np.cumsum(runs)
        for block, start, i, j, a, b in zip(blocks.tolist(), asked["start"].to_pylist(), run_ends - runs, run_ends, ends - lengths, ends):
            out.append((part, block, COUNTS, start, of_word[i:j], sizes[i:j], of_bigram[a:b]))
        return pa.concat_tables([kept, pa.Table.from_batches([_packed(out)]).cast(kept.schema)])

    return run


def _by_part(histories: np.ndarray, parts, kind: int, *others: np.ndarray) -> list[tuple]:
    """Packed rows for the parts of the histories."""
    if not len(histories):
        return []
    part = (histories % parts).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, arrays = part[order], [x[order] for x in (histories, *others)]
    edges = np.append(_starts(part), len(part))
    return [(int(part[i]), -1, kind, 0, *[x[i:j] for x in arrays]) for i, j in zip(edges[:-1], edges[1:])]


def _facts(history: np.ndarray, counts: np.ndarray, mass: np.ndarray, size: int) -> np.ndarray:
    """For each history: its bigrams by low count, tokens of the others, unigram mass of all."""
    low = counts <= DISCOUNTED
    facts = np.zeros((size, DISCOUNTED + 2))
    for r in range(1, DISCOUNTED + 1):
        facts[:, r - 1] = np.bincount(history[counts == r], minlength=size)
    facts[:, -2] = np.bincount(history[~low], counts[~low], size)
    facts[:, -1] = np.bincount(history, mass, size)
    return facts


def good_turing(spectrum: np.ndarray) -> np.ndarray:
    """Factors for counts 1 to ``DISCOUNTED``; ``spectrum[r]`` bigrams occur r times. Where
    the estimate is not between 0 and 1, as in small corpora, half a count is taken off."""
    r = np.arange(1, DISCOUNTED + 1)
    n = spectrum.astype(float)
    with np.errstate(all="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    return np.where((factor > 0) & (factor < 1), factor, (r - 0.5) / r)


def backoff_weights(total: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Back-off weight of each history, from its summed facts (see _facts). One more token
    than seen follows each history, so some mass is free in any case."""
    r = np.arange(1, DISCOUNTED + 1)
    tokens = total[:, :DISCOUNTED] @ r + total[:, DISCOUNTED]
    kept = total[:, :DISCOUNTED] @ (r * discounts) + total[:, DISCOUNTED]
    return (1 - kept / (tokens + 1)) / (1 - total[:, -1])


def _left(total: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Logarithm of the back-off weight times the tokens after the history, and one."""
    tokens = total[:, :DISCOUNTED] @ np.arange(1, DISCOUNTED + 1) + total[:, DISCOUNTED]
    return np.log10(backoff_weights(total, discounts) * (tokens + 1))


def _back_off(unigrams, discounts: np.ndarray):
    """One part of the histories: answers the blocks that have unseen bigrams."""

    def run(table: pa.Table) -> pa.Table:
        _, (wanted, number, blocks), _ = _arrays(table, UNSEEN, a=U64, b=np.int32, c=np.int64)
        if not len(wanted):
            return pa.Table.from_batches([_packed([])])
        _, (histories, counts, after), _ = _arrays(table, HISTORIES, a=U64, b=np.int64, c=np.int64)
        different, place = np.unique(wanted, return_inverse=True)
        at = np.minimum(np.searchsorted(different, histories), len(different) - 1)
        use = different[at] == histories
        left = _left(_facts(at[use], counts[use], after[use] * unigrams.value.each, len(different)), discounts)[place]
        order = np.argsort(blocks, kind="stable")
        number, blocks, left = number[order], blocks[order], left[order]
        edges = np.append(_starts(blocks), len(blocks))
        return pa.Table.from_batches([_packed([(0, int(blocks[i]), BACKOFFS, 0, number[i:j], left[i:j]) for i, j in zip(edges[:-1], edges[1:])])])

    return run


def _frequent_histories(counted: DataFrame, size: int) -> np.ndarray:
    """Facts about the frequent words as histories, summed over the parts."""
    names = [f"f{i}" for i in range(DISCOUNTED + 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                facts = _unpress(b, np.float64).reshape(-1, DISCOUNTED + 2)
                yield pa.RecordBatch.from_arrays([pa.array(_unpress(a, np.int32)), *[pa.array(x) for x in facts.T]], names=["history", *names])

    rows = counted.filter(F.col("kind") == FREQUENT_HISTORIES).select("a", "b").mapInArrow(run, "history int, " + ", ".join(f"{n} double" for n in names))
    got = rows.groupBy("history").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros((size, DISCOUNTED + 2))
    total[got["history"].to_numpy()] = np.stack([got[n].to_numpy() for n in names], 1)
    return total


def _finish(unigrams, discounts: np.ndarray, frequent: np.ndarray):
    """Scores of one block of documents from the counts of its bigrams."""

    def run(table: pa.Table) -> pa.Table:
        u = unigrams.value
        rows, (owner, times), _ = _arrays(table, ROWS, b=np.uint16, c=np.uint32)
        facts = pa.ipc.open_stream(rows["a"][0].as_py()).read_all()
        _, (of_word, sizes, counts), _ = _arrays(table.sort_by("start"), COUNTS, a=np.int64, b=np.uint32, c=np.int64)
        # The words before a text's tokens are the same as its tokens, in another order, so
        # each token is divided by its own count instead of that of the word before it.
        value = np.repeat(-np.log10(of_word + 1), sizes)
        factor = np.append(discounts, 1)[np.minimum(np.maximum(counts, 1), DISCOUNTED + 1) - 1]
        value += np.where(counts > 0, np.log10(np.maximum(counts, 1) * factor), np.repeat(u.log_probability(of_word), sizes))
        _, (number, left), _ = _arrays(table, BACKOFFS, a=np.int32, b=np.float64)
        value[number] += left
        _, (number, history), _ = _arrays(table, FREQUENT_UNSEEN, a=np.int32, b=np.int32)
        value[number] += frequent[history]
        total = lambda x: np.bincount(owner, np.repeat(x, times), facts.num_rows)
        out = facts.drop_columns(["_tokens"])
        known = total(np.repeat(of_word > 0, sizes)).astype(np.int64)
        for name, values in (("n_tokens", np.array(facts["_tokens"], np.int64)), ("n_known", known), ("base_score", total(np.repeat(u.base(of_word), sizes))), ("score", total(value))):
            out = out.append_column(name, pa.array(values))
        return out

    return run


def score_texts(documents: DataFrame, train: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every document with n_tokens, n_known (tokens of words in the
    training texts), train_tokens, base_score (log10 probability by smoothed unigrams) and
    score (log10 probability by the back-off model).

    ``train`` says which rows the model learns from; null is no. A null or empty text is its
    end alone. Repeated rows count as often as they occur. Without training texts all words
    are new and the scores still finite."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "language-model")
    rows = documents.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"), F.coalesce(train, F.lit(False)).alias("_train"))
    u = unigrams(scratch.keep("words", word_counts(rows)))
    scratch.drop("words")
    shared = spark.sparkContext.broadcast(u)
    counted = scratch.keep("counts", rows.mapInArrow(_deal(shared), PACKED).groupBy("part").applyInArrow(_count(shared), PACKED))

    spectrum = np.zeros(DISCOUNTED + 3, np.int64)
    for (a,) in counted.filter(F.col("kind") == SPECTRUM).select("a").toLocalIterator():
        spectrum += _unpress(a, np.int64)
    discounts = good_turing(spectrum)
    frequent = _left(_frequent_histories(counted, len(u.frequent)), discounts)
    backoffs = counted.filter(F.col("kind").isin(HISTORIES, UNSEEN)).groupBy("part").applyInArrow(_back_off(shared, discounts), PACKED)
    kept = ", ".join(f"`{c}` {t}" for c, t in rows.select(*keep).dtypes)
    answers = counted.filter("block >= 0").union(backoffs)
    scores = answers.groupBy("block").applyInArrow(_finish(shared, discounts, frequent), f"{kept}, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumn("train_tokens", F.lit(u.tokens).cast("long"))

"""Scoring texts with a Brown class-based bigram model.

Words are in one class if they have the same neighbours. The probability of a word given the
one before is that of its class following the other's class, times that of the word within
its class. Exchange clustering forms the classes from the most frequent words: it moves them
one at a time as long as the classes predict each other better. Every other word of the
training texts then joins the class whose neighbours are most like its own. Only words that
training never saw are classed by their last letters.

Counts and classes cover every training text and stay distributed: those of the most
frequent words go to all tasks as a table of fixed size, and occurrences of all others meet
theirs in a join, in which no word is frequent enough to overload a task.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.llm.common import most_frequent, read, stored

CLUSTERED_WORDS = 800  # form the classes
ENDINGS = 160  # groups of other words with the same ending, classed for unseen words
CLASSES = 32
HEAD_WORDS = 100_000  # counts and classes sent to every task
COUNTER_ENTRIES = 200_000  # distinct words a task holds before it passes their counts on
SWEEPS = 12
BATCH_TEXTS = 500  # texts whose tokens a task holds at once
SMOOTH = 0.5
END = b""  # the token that closes every text


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _count(batches):
    """Partial counts of the tokens in a task's texts."""
    counts: Counter = Counter()

    def rows():
        out = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > COUNTER_ENTRIES:
                yield rows()
    yield rows()


class Items:
    """What forms the classes: frequent words, the end of a text, and endings of other words."""

    def __init__(self, words: list[bytes]):
        self.known = {word: i for i, word in enumerate(words)} | {END: len(words)}
        self.size = len(words) + 1 + ENDINGS

    def ending(self, word: bytes) -> int:
        return self.size - ENDINGS + zlib.crc32(word[-3:]) % ENDINGS

    def __call__(self, word: bytes) -> int:
        item = self.known.get(word)
        return self.ending(word) if item is None else item


def _xlogx(x):
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each item: items move, one at a time, to the class that raises the
    likelihood of the class bigrams in ``pairs`` most, until none moves. The last item
    before the endings, the end of a text, is treated like any other."""
    n = len(pairs)
    pairs = pairs.astype(float)
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    member = np.empty(n, np.int64)
    member[np.argsort(-totals, kind="stable")] = np.arange(n) % classes
    one = np.eye(classes)
    table = one[member].T @ pairs @ one[member]
    for _ in range(sweeps):
        moved = 0
        for item in np.argsort(-totals, kind="stable"):
            if not totals[item]:
                continue
            old, self_pairs = member[item], pairs[item, item]
            after = np.bincount(member, pairs[item], classes)
            before = np.bincount(member, pairs[:, item], classes)
            after[old] -= self_pairs
            before[old] -= self_pairs
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            gain = (_xlogx(table + after) - _xlogx(table)).sum(axis=1) + (_xlogx(table + before[:, None]) - _xlogx(table)).sum(axis=0)
            own = np.diag(table)
            gain += _xlogx(own + after + before + self_pairs) + _xlogx(own) - _xlogx(own + after) - _xlogx(own + before)
            for sums, extra in ((table.sum(axis=1), after.sum()), (table.sum(axis=0), before.sum())):
                gain -= _xlogx(sums + extra + self_pairs) - _xlogx(sums)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else int(old)
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            member[item], moved = new, moved + (new != old)
        if not moved:
            break
    return member


def _number(texts, head: dict[bytes, int]):
    """Per text the numbers of its tokens in ``head``, -1 for others, and those others in order."""
    ids, rare = [], []
    for text in texts:
        words = tokens(text.as_py())
        ids.append(np.array([head.get(word, -1) for word in words], np.int32))
        rare.append([word for word in words if word not in head])
    return ids, rare


def _encode(shared):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                ids, rare = _number(batch.column(0).slice(start, BATCH_TEXTS), shared.value)
                columns = [pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(rare, pa.list_(pa.binary()))]
                yield pa.record_batch(columns, ["ids", "rare"])

    return run


def _runs(batches):
    """Encoded texts joined to runs of tokens. As each text closes with an end, the token
    before a text's first is an end, for the first text of a run that of the last."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(start, BATCH_TEXTS)
            ids = np.frombuffer(b"".join(part.column(0).to_pylist()), np.int32)
            yield ids, [word for words in part.column(1).to_pylist() for word in words]


def _items_of(ids, rare, items: Items, head_items: np.ndarray) -> np.ndarray:
    found = head_items[ids]
    found[ids < 0] = [items.ending(word) for word in rare]
    return found


def _count_pairs(shared):
    """Partial counts of neighbouring items."""

    def run(batches):
        items, head_items, _ = shared.value
        counts = np.zeros(items.size**2, np.int64)
        for ids, rare in _runs(batches):
            found = _items_of(ids, rare, items, head_items)
            counts += np.bincount(np.roll(found, 1) * items.size + found, minlength=len(counts))
        pair = np.nonzero(counts)[0]
        yield pa.record_batch([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    return run


def _beside(words, row, slots, n) -> pa.RecordBatch:
    """A row per word that lists its neighbours' slots with their counts; ``row`` is sorted."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(words)))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(n.astype(np.int64) * 2 * CLASSES + slots))
    return pa.record_batch([pa.array(words, pa.binary()), lists], ["word", "beside"])


def _neighbours(shared, item_class: np.ndarray):
    """How often each class stands before and after each word that did not form the classes."""

    def rarer(words, slots):
        found = pa.array(words, pa.binary()).dictionary_encode()
        row = found.indices.to_numpy()
        order = np.argsort(row, kind="stable")
        slots = np.concatenate(slots)[order].reshape(-1)
        return _beside(found.dictionary, np.repeat(row[order], 2), slots, np.ones(len(slots)))

    def run(batches):
        items, head_items, head_words = shared.value
        counts = np.zeros((len(head_words), 2 * CLASSES), np.int32)
        words, slots = [], []
        for ids, rare in _runs(batches):
            found = item_class[_items_of(ids, rare, items, head_items)]
            both = np.stack([np.roll(found, 1), CLASSES + np.roll(found, -1)], axis=1)
            known = ids >= 0
            np.add.at(counts.reshape(-1), (ids[known, None].astype(np.int64) * 2 * CLASSES + both[known]).reshape(-1), 1)
            words += rare
            slots.append(both[~known])
            if len(words) > COUNTER_ENTRIES:
                yield rarer(words, slots)
                words, slots = [], []
        if words:
            yield rarer(words, slots)
        own = np.nonzero((head_items >= items.size - ENDINGS) & counts.any(axis=1))[0]
        row, slot = np.nonzero(counts[own])
        yield _beside([head_words[i] for i in own], row, slot, counts[own][row, slot])

    return run


def _join_classes(table: np.ndarray):
    """Put each word into the class whose neighbours are most like its own: the one that
    raises the likelihood of the class bigrams in ``table`` most per occurrence."""
    logs = np.log(table + SMOOTH)
    before = logs - np.log(table.sum(axis=0) + SMOOTH * CLASSES)
    after = logs - np.log(table.sum(axis=1, keepdims=True) + SMOOTH * CLASSES)
    fit = np.concatenate([before, after.T])

    def run(batches):
        for batch in batches:
            counts = np.zeros((batch.num_rows, 2 * CLASSES), np.int64)
            lists = batch.column(1).flatten()
            row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            row = np.repeat(row, lists.value_lengths().to_numpy())
            n, slot = np.divmod(lists.flatten().to_numpy(), 2 * CLASSES)
            np.add.at(counts, (row, slot), n)
            columns = [batch.column(0), pa.array(counts[:, :CLASSES].sum(axis=1)), pa.array(np.argmax(counts @ fit, axis=1))]
            yield pa.record_batch(columns, ["word", "n", "class"])

    return run


def _places(ids, rare, head_class: np.ndarray):
    """The class of each token, -1 for the rarer ones, and for each of these the classes
    before and after it and the next token if that is a rarer one too."""
    found = np.where(ids >= 0, head_class[ids], -1)
    at = np.nonzero(ids < 0)[0]
    after = found[at + 1]  # a text closes with an end, which is never rare
    following = [word if c < 0 else None for word, c in zip([*rare[1:], None], after, strict=True)] if rare else []
    return found, found[at - 1], after, following


LINKS = "word binary, next_word binary, before long, after long, n long"


def _links(shared, head_class: np.ndarray):
    """Neighbouring classes, counted where both are known; else a row per rarer word."""

    def run(batches):
        names = [part.split()[0] for part in LINKS.split(", ")]
        counts = np.zeros((CLASSES, CLASSES), np.int64)
        for ids, rare in _runs(batches):
            found, before, after, following = _places(ids, rare, head_class)
            last = np.roll(found, 1)
            both = (last >= 0) & (found >= 0)
            counts += np.bincount(last[both] * CLASSES + found[both], minlength=CLASSES**2).reshape(CLASSES, CLASSES)
            columns = [pa.array(rare, pa.binary()), pa.array(following, pa.binary()), pa.array(before), pa.array(after)]
            yield pa.record_batch([*columns, pa.array(np.ones(len(rare), np.int64))], names)
        a, b = np.nonzero(counts)
        none = pa.nulls(len(a), pa.binary())
        yield pa.record_batch([none, none, pa.array(a), pa.array(b), pa.array(counts[a, b])], names)

    return run


def _next(words: DataFrame) -> DataFrame:
    return words.select(F.col("word").alias("next_word"), F.col("class").alias("next_class"))


def _class_table(links: DataFrame, words: DataFrame) -> np.ndarray:
    """How often each class follows each other one, over all ``links``."""
    table = np.zeros((CLASSES, CLASSES))
    rare = links.where("word is not null").join(words.select("word", "class"), "word")
    two = rare.where("next_word is not null").join(_next(words), "next_word")
    steps = links.where("word is null").select("before", "after", "n")
    sides = F.array(F.struct("before", F.col("class").alias("after")), F.struct(F.col("class").alias("before"), "after"))
    steps = steps.union(rare.select(F.inline(sides), "n").where("before >= 0 and after >= 0"))
    for row in steps.union(two.select("class", "next_class", "n")).groupBy("before", "after").agg(F.sum("n").alias("n")).collect():
        table[row["before"], row["after"]] = row["n"]
    return table


class Model:
    """Class transitions and sizes, the classes of endings, and counts and classes of frequent words."""

    def __init__(self, items: Items, item_class: np.ndarray, table: np.ndarray, head: dict[bytes, int], head_n, head_class, sizes):
        self.items, self.item_class, self.head, self.head_class = items, item_class, head, head_class
        self.head_counts = np.log10(np.array(head_n) + SMOOTH)
        self.transition = np.log10((table + SMOOTH) / (table.sum(axis=1, keepdims=True) + SMOOTH * CLASSES))
        count, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
        for which, n, words in sizes:
            count[which], distinct[which] = n, words
        self.total, self.vocabulary = int(count.sum()), int(distinct.sum())
        self.class_size = np.log10(count + SMOOTH * (distinct + 1))
        self.base_size = float(np.log10(self.total + SMOOTH * (self.vocabulary + 1)))


def train(documents: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """Learn from all ``documents``: the model, and the stored count and class of every token."""
    spark = documents.sparkSession
    rows = documents.select(F.col(text).cast("string"))
    counts = stored(rows.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    by_word = {bytes(r["word"]): r["n"] for r in most_frequent(counts, HEAD_WORDS).union(counts.where(F.col("word") == F.lit(END))).collect()}
    by_word.setdefault(END, 0)
    head_words = sorted(by_word, key=lambda word: (-by_word[word], word))
    head = {word: i for i, word in enumerate(head_words)}
    items = Items([word for word in head_words[: CLUSTERED_WORDS + 1] if word != END][:CLUSTERED_WORDS])
    encoded = stored(rows.mapInArrow(_encode(spark.sparkContext.broadcast(head)), "ids binary, rare array<binary>"), "numbered_texts")

    shared = spark.sparkContext.broadcast((items, np.array([items(word) for word in head_words]), head_words))
    pairs = np.zeros(items.size**2, np.int64)
    seen = encoded.mapInArrow(_count_pairs(shared), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[seen.column("pair").to_numpy()] = seen.column("n").to_numpy()
    pairs = pairs.reshape(items.size, items.size)
    item_class = exchange_clusters(pairs)
    one = np.eye(CLASSES)[item_class]

    beside = encoded.mapInArrow(_neighbours(shared, item_class), "word binary, beside array<long>")
    beside = beside.groupBy("word").agg(F.collect_list("beside").alias("beside"))
    schema = "word binary, n long, class long"
    formed = [(word, by_word[word], int(item_class[i])) for word, i in items.known.items() if by_word[word]]
    words = beside.mapInArrow(_join_classes(one.T @ pairs @ one), schema).union(spark.createDataFrame(formed, schema))
    words = stored(words, "word_classes")

    least = min((by_word[word] for word in head_words if word != END), default=float("inf"))
    classes = {bytes(r["word"]): r["class"] for r in words.where(F.col("n") >= least).collect()}
    head_class = np.array([classes.get(word, item_class[items(word)]) for word in head_words])
    table = _class_table(stored(encoded.mapInArrow(_links(shared, head_class), LINKS), "class_links"), words)
    sizes = words.groupBy("class").agg(F.sum("n"), F.count("n")).collect()
    return Model(items, item_class, table, head, [by_word[word] for word in head_words], head_class, sizes), words


PARTS = (
    "doc_id long, word binary, next_word binary, before long, after long, unseen_class long, next_unseen_class long, "
    "n_tokens long, n_known long, counts double, classes double"
)


def _score_rows(batch, model: Model) -> pa.RecordBatch:
    ids, rare = _number(batch.column(1), model.head)
    lengths = np.array([len(own) for own in ids])
    starts, ids = np.cumsum(lengths) - lengths, np.concatenate(ids)
    doc = np.repeat(np.arange(len(lengths)), lengths)[ids < 0]
    rare = [word for words in rare for word in words]
    found, before, after, following = _places(ids, rare, model.head_class)
    last, known = np.roll(found, 1), found >= 0
    steps = np.where(known, -model.class_size[found], 0.0) + np.where(known & (last >= 0), model.transition[last, found], 0.0)
    counts = np.where(known, model.head_counts[ids], 0.0)
    sums = [lengths, *(np.add.reduceat(values, starts) for values in (known.astype(np.int64), counts, steps))]

    unseen = model.item_class[np.array([model.items.ending(word) for word in rare], np.int64)]
    texts, none = len(lengths), len(rare)
    gap = pa.nulls(texts, pa.int64())
    columns = [pa.concat_arrays([batch.column(0), batch.column(0).take(pa.array(doc))])]
    columns += [pa.array([None] * texts + words, pa.binary()) for words in (rare, following)]
    columns += [pa.concat_arrays([gap, pa.array(values, pa.int64())]) for values in (before, after, unseen, np.roll(unseen, -1))]
    columns += [pa.array(np.concatenate([values, np.zeros(none, values.dtype)])) for values in sums]
    return pa.record_batch(columns, [part.split()[0] for part in PARTS.split(", ")])


def _score_batches(shared):
    """A row per text with all that the model knows, and one per rarer word of the text."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                yield _score_rows(batch.slice(start, BATCH_TEXTS), shared.value)

    return run


def score(documents: DataFrame, model: Model, words: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    ``score`` is the text's log10 probability under the class model, ``base_score`` under
    single word frequencies; ``n_known`` counts tokens seen in training. A null or empty
    text is its end token alone. Rows that repeat a ``doc_id`` are added up as one text;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    parts = stored(rows.mapInArrow(_score_batches(shared), PARTS), "score_parts")
    transition, class_size = F.lit(model.transition.ravel().tolist()), F.lit(model.class_size.tolist())

    def step(a, b):
        return F.when((a >= 0) & (b >= 0), F.get(transition, (a * CLASSES + b).cast("int"))).otherwise(0.0)

    rare = parts.where("word is not null").join(words, "word", "left")
    zero = F.lit(0).cast("long")
    own, seen = F.coalesce("class", "unseen_class"), F.coalesce("n", F.lit(0))
    one = rare.select(
        "doc_id",
        zero.alias("n_tokens"),  # the text's own row has them all
        F.when(seen > 0, 1).otherwise(0).cast("long").alias("n_known"),
        F.log10(seen + SMOOTH).alias("counts"),
        (step(F.col("before"), own) + step(own, F.col("after")) - F.get(class_size, own.cast("int"))).alias("classes"),
    )
    two = rare.where("next_word is not null").join(_next(words), "next_word", "left")
    two = two.select("doc_id", zero, zero, F.lit(0.0), step(own, F.coalesce("next_class", "next_unseen_class")))
    sums = ["n_tokens", "n_known", "counts", "classes"]
    whole = parts.where("word is null").select("doc_id", *sums).union(one).union(two)
    whole = whole.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in sums])
    return whole.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * F.lit(model.base_size)).alias("base_score"),
        (F.col("counts") + F.col("classes")).alias("score"),
    )


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents that the model doesn't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1


def likelihood_report(spark, tables_dir: str) -> DataFrame:
    """The log-probability of every document under word frequencies and under the class model."""
    docs = read(spark, tables_dir, "documents")
    model, words = train(docs.where(~held_out()))
    scores = score(docs, model, words)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

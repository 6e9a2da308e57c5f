"""Language identification by known words first, then ever shorter character n-grams.

The model holds the frequency of words per language. A known word votes with its
log-frequency in each language; an unseen word falls back to its character 5-grams, and if
the model knows none of them to 4-grams, and so on down to single letters. Both tables hold
every word and n-gram of the training texts, so a language with few texts is learned beside
any number of others.

The tables stay distributed. The most frequent words also go to all tasks, where they vote
at once; the other words of a text meet their counts in a join. A word votes only in the
languages that have it: what it gives all others depends on its level alone (a known word,
or the length of its n-grams), and is added per text in the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.llm.common import broadcast_if_small, most_frequent, read, stored

WORD = regex.compile(r"\p{L}+")
GRAM_LENGTHS = (5, 4, 3, 2, 1)
HEAD_WORDS = 100_000  # words whose counts are sent to every task
COUNTER_ENTRIES = 400_000  # distinct words or n-grams a task holds before it passes their counts on
UNKNOWN = "und"


@dataclass
class Model:
    """Stored counts of words and n-grams by language, and what is derived from their sums.

    ``floor[k]`` is the log-frequency, per language, of a word (k = 0) or an n-gram of k
    letters that the language lacks. ``head`` numbers the rows of ``head_logs``.
    """

    languages: list[str]
    words: DataFrame
    grams: DataFrame
    floor: np.ndarray
    head: dict[str, int]
    head_logs: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of one text and its probability among the learned ones."""
        one = self.words.sparkSession.createDataFrame([(0, text)], "doc_id long, text string")
        return tuple(identify(one, self).select("lang_pred", "score").first())


def _all_grams(word: str, lengths=GRAM_LENGTHS):
    return (word[i : i + n] for n in lengths for i in range(len(word) - n + 1))


def _partial_counts(name: str, add):
    """Counts of (language, ``name``) in a task's rows; ``add`` puts a batch into counters by language."""

    def rows(counts):
        langs = [lang for lang, own in counts.items() for _ in own]
        keys = [key for own in counts.values() for key in own]
        n = [n for own in counts.values() for n in own.values()]
        counts.clear()
        return pa.record_batch([pa.array(langs, pa.string()), pa.array(keys, pa.string()), pa.array(n, pa.int64())], ["lang", name, "n"])

    def run(batches):
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for _ in add(counts, batch):
                if sum(map(len, counts.values())) > COUNTER_ENTRIES:
                    yield rows(counts)
        yield rows(counts)

    return run


def _add_words(counts, batch):
    for lang, text in zip(batch.column(0), batch.column(1), strict=True):
        yield counts[lang.as_py()].update(WORD.findall(text.as_py().lower()))


def _add_grams(counts, batch):
    for word, by_lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        grams = list(_all_grams(word))
        for one in by_lang:
            own, n = counts[one["lang"]], one["n"]
            for gram in grams:
                own[gram] += n
        yield


def _by_key(counts: DataFrame, key: str) -> DataFrame:
    """One stored row per ``key``: its total ``n`` and its counts ``by_lang``."""
    sums = counts.groupBy(key, "lang").agg(F.sum("n").alias("n"))
    return stored(sums.groupBy(key).agg(F.sum("n").alias("n"), F.collect_list(F.struct("lang", "n")).alias("by_lang")), f"language_{key}s")


def train(labelled: DataFrame, lang: str = "lang", text: str = "text") -> Model:
    """Learn from all rows of ``labelled`` with a language and a text.

    An empty table, or one without labels, gives a model that answers ``und``.
    """
    rows = labelled.select(F.col(lang).cast("string"), F.col(text).cast("string")).dropna()
    schema = "lang string, {} string, n long"
    words = _by_key(rows.mapInArrow(_partial_counts("word", _add_words), schema.format("word")), "word")
    seen = words.select("word", "by_lang")
    grams = _by_key(seen.mapInArrow(_partial_counts("gram", _add_grams), schema.format("gram")), "gram")

    levels = words.select(F.lit(0).alias("level"), "by_lang").union(grams.select(F.length("gram"), "by_lang"))
    sums = levels.select("level", F.inline("by_lang")).groupBy("level", "lang").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row["lang"] for row in sums})
    totals = np.zeros((len(GRAM_LENGTHS) + 1, len(languages)))
    for row in sums:
        totals[row["level"], languages.index(row["lang"])] = row["n"]
    distinct = np.array([words.count()] + [grams.count()] * len(GRAM_LENGTHS), float)
    floor = np.log(0.5) - np.log(np.maximum(totals + distinct[:, None], 1))

    frequent = most_frequent(words, HEAD_WORDS).collect()
    column = {lang: i for i, lang in enumerate(languages)}
    logs = np.tile(floor[0], (len(frequent), 1))
    for i, row in enumerate(frequent):
        for one in row["by_lang"]:
            logs[i, column[one["lang"]]] += np.log1p(2 * one["n"])
    return Model(languages, words, grams, floor, {row["word"]: i for i, row in enumerate(frequent)}, logs)


PARTS = "row long, doc_id long, word string, times long, votes array<double>"


def _split_votes(shared):
    """A row per text with the votes of its frequent words, and one per other word of it.

    ``votes`` is null in a text without letters. ``row`` tells apart texts that share a ``doc_id``.
    """

    def run(batches):
        head, logs = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                times = Counter(WORD.findall((text.as_py() or "").lower()))
                known = [(head[word], n) for word, n in times.items() if word in head]
                at, weights = np.array(known, np.int64).reshape(-1, 2).T
                out.append((row, doc_id, None, 0, weights @ logs[at] if times else None))
                out += [(row, doc_id, word, n, None) for word, n in times.items() if word not in head]
                row += 1
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.float64())]
            columns = zip(*out, strict=True) if out else [[]] * len(types)
            names = ["row", "doc_id", "word", "times", "votes"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def _word_grams(lengths):
    def run(batches):
        for batch in batches:
            found = [(w, g, n) for w in batch.column(0).to_pylist() for g, n in Counter(_all_grams(w, lengths)).items()]
            words, grams, times = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(words, pa.string()), pa.array(grams, pa.string()), pa.array(times, pa.int64())]
            yield pa.record_batch(columns, ["word", "gram", "times"])

    return run


def _slots(model: Model, by_lang, level, share=1.0):
    """Votes of one word or n-gram: ``(slot, vote)`` for each language that has it, then its
    weight in the slot of its level, which follow those of the languages."""
    names = F.array(*[F.lit(lang) for lang in model.languages])
    votes = F.transform(
        by_lang,
        lambda one: F.struct(
            (F.array_position(names, one["lang"]) - 1).cast("int").alias("slot"), (share * F.log1p(2 * one["n"])).alias("vote")
        ),
    )
    own = F.struct((F.lit(len(model.languages)) + level).cast("int").alias("slot"), (F.lit(1.0) * share).alias("vote"))
    return F.concat(votes, F.array(own))


def _backoff(unseen: DataFrame, model: Model, lengths) -> DataFrame:
    """``(word, slots)`` by the longest n-grams of each unseen word that the model knows."""
    grams = unseen.mapInArrow(_word_grams(lengths), "word string, gram string, times long").join(model.grams, "gram")
    levels = grams.groupBy("word", F.length("gram").alias("level")).agg(
        F.sum("times").alias("total"), F.collect_list(F.struct("times", "by_lang")).alias("found")
    )
    best = levels.groupBy("word").agg(F.max_by(F.struct("level", "total", "found"), "level").alias("best")).select("word", "best.*")
    one = best.select("word", "level", "total", F.explode("found").alias("one"))
    return one.select("word", _slots(model, F.col("one.by_lang"), F.col("level"), F.col("one.times") / F.col("total")).alias("slots"))


def _decide(languages: list[str], floor: np.ndarray):
    def run(batches):
        for batch in batches:
            found = []
            for slots in batch.column(1).to_pylist():
                votes = np.zeros(len(languages) + len(floor))
                seen = [(one["slot"], one["vote"]) for one in slots if one["slot"] is not None]
                if not seen:
                    found.append((UNKNOWN, 0.0))
                    continue
                for slot, vote in seen:
                    votes[slot] = vote
                # rounded, as the order in which votes are added up must not break a tie
                votes = np.round(votes[: len(languages)] + votes[len(languages) :] @ floor, 9)
                share = np.exp(votes - votes.max())
                best = int(np.argmax(votes))
                found.append((languages[best], float(share[best] / share.sum())))
            langs, scores = zip(*found, strict=True) if found else ((), ())
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    return run


def identify(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document, judged by its whole text alone.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 if the text is null or
    has no letter. Equal votes go to the language that sorts first. Repeated rows give
    repeated rows, and other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast((model.head, model.head_logs))
    parts = stored(rows.mapInArrow(_split_votes(shared), PARTS), "language_parts")
    rare = parts.where("word is not null").select("row", "word", "times")

    unseen = stored(rare.select("word").distinct().join(model.words, "word", "left_anti"), "unseen_words")
    longest = stored(_backoff(unseen, model, GRAM_LENGTHS[:1]), "unseen_word_votes")
    shorter = _backoff(unseen.join(longest, "word", "left_anti"), model, GRAM_LENGTHS[1:])
    seen = model.words.select("word", _slots(model, F.col("by_lang"), F.lit(0)).alias("slots"))
    votes = rare.join(seen.union(longest).union(shorter), "word").select("row", "times", F.inline("slots"))

    # ids stay with the texts: what is shuffled per word names only the row
    whole = parts.where("word is null")
    each = whole.select("row", F.posexplode_outer("votes").alias("slot", "vote")).union(votes.select("row", "slot", F.col("times") * F.col("vote")))
    sums = each.groupBy("row", "slot").agg(F.sum("vote").alias("vote"))
    texts = sums.groupBy("row").agg(F.collect_list(F.struct("slot", "vote")).alias("slots"))
    return whole.select("row", "doc_id").join(texts, "row").select("doc_id", "slots").mapInArrow(_decide(model.languages, model.floor), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """The quarter of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_report(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fixed quarter of them is never learned from."""
    docs = read(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _with_letters(documents: DataFrame, text: str) -> DataFrame:
    at = documents.columns.index(text)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([bool(WORD.search(t.as_py() or "")) for t in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def keep_identified(documents: DataFrame, model: Model, lang: str = "lang", text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose language can be told, with that language in ``lang``.

    Every text is judged; null texts and those without letters go. If the model knows no
    language, because no row had one to learn from, texts with letters stay as they are.
    """
    if not model.languages:
        return _with_letters(documents, text)
    keyed = documents.withColumn("_text", F.xxhash64(text))  # equal texts have equal answers
    found = identify(keyed, model, "_text", text).where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("_text"), "lang_pred").distinct()
    told = keyed.join(broadcast_if_small(stored(found, "told_languages")), "_text")
    return told.withColumn(lang, F.col("lang_pred").cast(documents.schema[lang].dataType)).select(documents.columns)

"""Quality rules kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a new policy (a set of rules that reject) or
the effect of a single rule comes from bitwise operations on the ledger,
without reading the texts again.

Insults differ by language, so besides a short English list the rules use word
stems that labelled toxic documents have far more often than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.storage import corpus_table, has_table, packed
from feedframe.operators.once import with_columns_once

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

#: Words that insult; a document that uses many of them is rejected.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: The first four letters of every word that has as many.
STEM = r"(\p{L}{4})\p{L}*+"
#: Labelled documents from which toxic stems are learned, about.
LABELLED = 20_000
#: Stems that are kept at most, the most frequent ones.
STEMS = 1_000
#: A toxic stem is in one of so many toxic documents at least, and so many times as often as in others.
ONE_OF, TIMES = 100, 6

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_insults", "n_toxic_stems")

#: Each rule by name: the condition on the measures under which a document fails it. Its place is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
    "insults": "n_insults >= 2 AND 500 * n_insults >= n_words",
    "toxic_stems": "n_toxic_stems >= 2 AND 100 * n_toxic_stems >= n_words",
}

#: Versions of the policy: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "insults"),
    "v3": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Most texts repeat no window, which one hash set shows; only for the others
    are the windows sorted to find where the repeated ones start.
    """
    count = F.size(words)
    starts = F.when(count >= WINDOW, F.sequence(F.lit(1), count - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>"))
    ids = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(ids: Column) -> Column:
        order = F.array_sort(F.transform(ids, lambda x, i: F.struct(x.alias("id"), i.alias("at"))))

        def same(a: Column, i: Column, j: Column) -> Column:
            return F.coalesce(F.get(a, i)["id"] == F.get(a, j)["id"], F.lit(False))

        def starts_of(a: Column) -> Column:
            twice = F.filter(
                F.transform(a, lambda x, i: F.when(same(a, i, i - 1) | same(a, i, i + 1), x["at"])),
                lambda at: at.isNotNull())
            return F.array_sort(twice)

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return _let(order, lambda a: _let(starts_of(a), length))

    return _let(ids, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0)).otherwise(covered(x)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _stems(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(STEM), F.lit(1))


def learn_toxic_stems(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, text: str = "text") -> list[str]:
    """Word stems that mark toxic documents, learned from ``labels`` (``doc_id, toxic``).

    About ``labelled`` documents, spread evenly over all labelled ones, are
    read. Labels without a value do not count; without toxic documents, or
    without others, there are no stems.
    """
    judged = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    n, toxic = judged.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return []
    share = min(1.0, labelled / n)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    texts = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(judged.where(place < share)), "doc_id")
    found = texts.select("toxic", F.explode(F.array_distinct(_stems(F.col("text")))).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    marks = found.where(
        (F.col("bad") >= max(3.0, share * toxic / ONE_OF))
        & (F.col("bad") / toxic >= TIMES * (F.col("good") + 1) / (n - toxic)))
    return [r.stem for r in marks.orderBy(F.desc("bad"), "stem").limit(STEMS).collect()]


def toxic_stems_of(spark: SparkSession, docs: DataFrame, tables_dir: str) -> list[str]:
    """The stems learned from the folder's table ``labels``; none if it has no such table."""
    if not has_table(spark, tables_dir, "labels"):
        return []
    return learn_toxic_stems(docs, corpus_table(spark, tables_dir, "labels", "doc_id", "toxic"))


def measure(docs: DataFrame, text: str = "text", toxic_stems: Sequence[str] = ()) -> DataFrame:
    """Add the measures of every whole text; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words``, ``n_insults`` and ``n_toxic_stems`` (words that begin
    with one of ``toxic_stems``).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = with_columns_once(docs, {
        "_words": F.regexp_extract_all(body, F.lit(f"({WORD})"), F.lit(1)),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)),
    })
    insult = r"(?i)\b(?:" + "|".join(INSULTS) + r")\b"
    counted = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(body) - F.regexp_count(body, F.lit(SPACE)),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_insults": F.regexp_count(body, F.lit(insult)),
        "n_toxic_stems": F.size(F.filter(_stems(body), lambda stem: stem.isin(*toxic_stems))) if toxic_stems else F.lit(0),
    }
    return with_columns_once(split, {k: v.cast("long") for k, v in counted.items()}).drop("_words", "_lines")


def ledger(docs: DataFrame, text: str = "text", toxic_stems: Sequence[str] = ()) -> DataFrame:
    """Add the measures and ``failed``, the bits of the rules that each document fails."""
    bits = sum((F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(RULES.values())),
               F.lit(0).cast("long"))
    return measure(docs, text, toxic_stems).withColumn("failed", bits)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those it alone rejects.

    One aggregate over the ledger; leaving a rule out would keep ``only`` more documents.
    """
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    rules = [(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[policy]]
    sums = entries.agg(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias("failing"),
                 F.count_if(hit == bit).alias("only"))
        for rule, bit in rules]).alias("rules"))
    return sums.select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "v3", text: str = "text", toxic_stems: Sequence[str] = ()) -> DataFrame:
    """The documents that pass the policy, with the columns they came with."""
    rows = docs.select(packed(docs), F.col(text).alias("text"))
    return ledger(rows, toxic_stems=toxic_stems).where(passes(policy)).select("doc.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, failed rules and verdict for every document of the corpus."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    entries = ledger(docs, toxic_stems=toxic_stems_of(spark, docs, tables_dir))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v3").alias("kept"), "n_lines", "n_insults", "n_toxic_stems", "failed")

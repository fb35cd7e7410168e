"""Document fingerprints that follow edit distance: order MinHash in Spark SQL functions.

A text is read as overlapping word pairs, numbered by occurrence, so that a
pair's second appearance is an element of its own.  Elements are hashed into
``BINS`` bins; each bin keeps its two smallest hashes, puts them back into text
order and hashes the two together.  Texts that share many pairs in the same
order agree in many bins, while moving passages around changes the tuples that
a plain MinHash would keep.

Word pairs say little about texts with few words, or in scripts without spaces,
where one changed letter changes a large part of the pairs.  Such texts get a
second set of bins over runs of characters.  Two texts are as alike as the
set that shows more likeness, of those that both have.

Everything is an expression on built-in functions; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.llm.packed import stored

BIN_BITS = 5
BINS = 1 << BIN_BITS
TUPLE = 2

WORDS_IN_RUN = 2
CHARACTERS_IN_RUN = 5

# Characters count too in texts up to this length, and where words are longer than this on average.
SHORT_TEXT = 400
LONG_WORDS = 20

# Low bits of an element that hold its place in the text; longer texts count places anew.
PLACES = (1 << 24) - 1

_JUMPS = [1 << i for i in range(30, -1, -1)]


def with_fingerprint(df: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """``df`` with ``fingerprint array<int>`` added: one number for each bin that has elements.

    Equal texts have equal fingerprints.  Null counts as the empty text; texts
    without words share one fingerprint.
    """
    trimmed, words, characters = (f"{fingerprint}: {step}" for step in ("trimmed", "words", "characters"))
    kept = [F.col(f"`{c}`") for c in df.columns]
    at_work = df.withColumn(trimmed, F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r")))
    at_work = at_work.withColumn(words, F.split(f"`{trimmed}`", r"[ \t-\r]+"))
    length = F.length(f"`{trimmed}`")
    few_words = (length <= SHORT_TEXT) | (length > F.size(f"`{words}`") * LONG_WORDS)
    at_work = at_work.withColumn(characters, F.when(few_words, F.split(f"`{trimmed}`", "")))
    at_work = _with_bins(at_work, words, WORDS_IN_RUN, 0)
    at_work = _with_bins(at_work, characters, CHARACTERS_IN_RUN, BINS)
    both = F.concat(F.col(f"`{words}: bins`"), F.coalesce(F.col(f"`{characters}: bins`"), F.array().cast("array<int>")))
    return at_work.select(*kept, both.alias(fingerprint))


def _with_bins(df: DataFrame, units: str, run: int, first_bin: int) -> DataFrame:
    """``df`` with ``<units>: bins``: the tuples of runs of ``run`` units, null where ``units`` is.

    Elements are single numbers, a hash above a place in the text, since Spark sorts
    arrays of numbers many times faster than arrays of structs.
    """
    runs, elements, ordered, bins = (f"{units}: {step}" for step in ("runs", "elements", "ordered", "bins"))
    column = lambda name: F.col(f"`{name}`")
    above = lambda x: x.bitwiseAND(F.lit(~PLACES))
    place = lambda x: x.bitwiseAND(F.lit(PLACES))
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)

    def run_at(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(column(units), i + j) for j in range(run)])
        return above(hashed).bitwiseOR(i.cast("long").bitwiseAND(F.lit(PLACES)))

    def numbered(x: Column, i: Column) -> Column:
        earlier = lambda at: above(F.get(column(runs), at)) == above(x)
        # Equal runs are neighbours in text order: jump back to the first of them.
        first = F.aggregate(
            F.array(*map(F.lit, _JUMPS)), i, lambda at, jump: F.when((at >= jump) & earlier(at - jump), at - jump).otherwise(at)
        )
        repeat = F.when((i > 0) & earlier(i - 1), i - first).otherwise(F.lit(0))
        return above(F.xxhash64(above(x), repeat)).bitwiseOR(place(x))

    def tuple_hash(x: Column, i: Column) -> Column:
        after = F.get(column(ordered), i + 1)
        both = F.xxhash64(x["element"], F.when(after["bin"] == x["bin"], after["element"]))
        marked = F.shiftleft(both, BIN_BITS + 1).bitwiseOR(x["bin"]).bitwiseOR(F.lit(first_bin))
        return marked.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")

    last = F.greatest(F.size(column(units)) - run, F.lit(0))
    all_runs = F.sort_array(F.transform(F.sequence(F.lit(0), last), run_at))
    df = df.withColumn(runs, F.when(column(units).isNotNull(), all_runs))
    df = df.withColumn(elements, F.sort_array(F.transform(column(runs), numbered)))
    smallest = F.filter(
        column(elements), lambda x, i: (i < TUPLE) | (bin_of(F.get(column(elements), i - TUPLE)) != bin_of(x))
    )
    in_order = F.transform(smallest, lambda x: F.struct(bin_of(x).alias("bin"), place(x).alias("at"), above(x).alias("element")))
    df = df.withColumn(ordered, F.sort_array(in_order))
    # The first element of a bin stands for the bin's tuple.
    tuples = F.transform(
        column(ordered),
        lambda x, i: F.when((i < 1) | (F.get(column(ordered), i - 1)["bin"] != x["bin"]), tuple_hash(x, i)),
    )
    return df.withColumn(bins, F.filter(tuples, lambda x: x.isNotNull()))


def likeness(a: Column, b: Column) -> Column:
    """Share of bins, of those used by either fingerprint, in which both agree.

    Bins of characters are compared only if both texts have them.
    """
    bins = lambda fingerprint: F.transform(fingerprint, lambda x: x.bitwiseAND(F.lit(2 * BINS - 1)))

    def agreeing(of_characters: bool) -> Column:
        own = lambda x: (x.bitwiseAND(F.lit(BINS)) != 0) == F.lit(of_characters)
        x, y = F.filter(a, own), F.filter(b, own)
        return F.when((F.size(x) > 0) & (F.size(y) > 0), F.size(F.array_intersect(x, y)) / F.size(F.array_union(bins(x), bins(y))))

    return F.greatest(agreeing(False), agreeing(True))


def fingerprint_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")


def edit_report(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike these and the next document are.

    ``edits`` has ``key, doc_id, text, edited, next_key`` and ``next_doc_id``; ``next_key`` is the ``key`` of the
    document to compare with.  Rows with equal keys hold equal texts.
    """
    both = with_fingerprint(with_fingerprint(edits, "text", "own"), "edited", "changed")
    both = stored(
        both.select(
            "key", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            "own", "changed", "next_key", "next_doc_id",
        ),
        "fingerprints",
    )
    after = both.select(F.col("key").alias("next_key"), F.col("own").alias("next")).dropDuplicates(["next_key"])
    return both.join(after, "next_key").select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        "next_doc_id",
    )

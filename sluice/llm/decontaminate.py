"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, mid-sentence names and units after a number
turn into typed placeholders. Every template is read in two forms: word by
word, and with neighbouring placeholders of one type merged into one slot, so
that a value may be swapped for one of more or fewer words. Benchmark templates
are indexed by every window of :data:`WINDOW` words, document templates are cut
into consecutive windows, so every shared run of ``2 * WINDOW - 1`` words meets
in the hash join; shorter items are looked up from every word of a document. A
candidate counts if enough of the item's template stands at that place and the
placeholders were filled consistently. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import read_table

WINDOW = 6
#: Share of an item's words, or number of words, that must match at one place.
MIN_SHARE, MIN_WORDS = 0.8, 50
UNITS = ("km m cm mm mi miles mile feet ft inches inch kg g mg lb lbs pounds oz ml l litres liters gallons seconds minutes hours days "
         "weeks months years percent dollars euros cents usd eur").split()
#: Benchmark windows that are sent to every executor rather than shuffled, at most (about 100 bytes each).
MAX_BROADCAST_WINDOWS = 500_000
SLOTS = ("#", "@", "%")
#: A name inside a sentence (also after an article or initial), or at its start if another name follows.
NAME = r"(?<=[\p{Ll}\d,;:] |(?<!\p{L})\p{Lu} )\p{Lu}\p{L}*|(?<!\p{L})\p{Lu}\p{L}*(?= \p{Lu}\p{Ll})"


def _plain(text: Column) -> Column:
    """Letters and digits only, single blanks; a number is one word whatever separators it has."""
    joined = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    apart = F.regexp_replace(joined, r"(?<=\d)(?=\p{L})", " ")
    return F.trim(F.regexp_replace(apart, r"[^\p{L}\p{N}@]+", " "))


def template(text: Column) -> Column:
    """Lower-case words with ``#`` for numbers, ``@`` for each word of a name and ``%`` for units after a number."""
    named = F.regexp_replace(F.translate(text, "@", " "), NAME, "@")
    numbered = F.regexp_replace(F.lower(_plain(named)), r"\p{N}+", "#")
    return F.regexp_replace(numbered, rf"(?<=# )({'|'.join(UNITS)})(?= |$)", "%")


def _merged(words: Column) -> Column:
    """A template with neighbouring placeholders of one type as one slot."""
    return F.regexp_replace(words, r"(?<![^ ])([#@%])(?: \1)+(?![^ ])", "$1")


def _in_form(rows: DataFrame) -> DataFrame:
    """``template`` and ``plain`` in the form that ``merged`` names; a merged slot keeps its whole value."""
    word = lambda i: F.get("template", i)
    first = F.filter(F.sequence(F.lit(0), F.size("template") - 1), lambda i: ~F.col("merged") | (i == 0) | ~word(i).isin(*SLOTS) | (word(i) != word(i - 1)))
    value = lambda i, n: F.array_join(F.slice("plain", i + 1, F.coalesce(F.get("first", n + 1), F.size("plain")) - i), " ")
    return rows.withColumn("first", first).withColumns({"template": F.transform("first", word), "plain": F.transform("first", value)}).drop("first")


def _words(text: Column) -> list[Column]:
    return [F.split(template(text), " ").alias("template"), F.split(_plain(F.translate(text, "@", " ")), " ").alias("plain")]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ids, ``matched_words``, ``item_words``, ``changed_slots``.

    Items below :data:`WINDOW` words are too short to tell and never match, nor
    do items that hold nothing but numbers, names and units.
    Where only the merged form matches, or matches more, a merged slot counts
    as one word. Null and empty texts match nothing; repeated rows count once;
    a null id is an id of its own; other columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("item_text")).where("item_text is not null")
    items = items.distinct().select("item", *_words(F.col("item_text")), F.explode(F.array(F.lit(False), F.lit(True))).alias("merged"))
    items = _in_form(items).select("item", "merged", F.col("template").alias("item_template"), F.col("plain").alias("item_plain"))
    starts = items.where(F.size("item_template") >= WINDOW).select(
        "item", "merged", "item_template", F.explode(F.sequence(F.lit(0), F.size("item_template") - WINDOW)).alias("item_at"))
    # Placeholders alone would meet every table of numbers; the merged form finds what stands around them.
    starts = starts.where(F.exists(F.slice("item_template", F.col("item_at") + 1, WINDOW), lambda word: ~word.isin(*SLOTS)))
    windows = starts.select("item", "merged", "item_at", (F.size("item_template") < 2 * WINDOW - 1).alias("short"),
                            F.xxhash64(F.array_join(F.slice("item_template", F.col("item_at") + 1, WINDOW), " ")).alias("window"))
    n_windows, n_short = windows.agg(F.count("*"), F.count_if("short")).first()
    if n_windows <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    forms = own.select("id", template(F.col("text")).alias("words")).select("id", F.posexplode(F.array("words", _merged(F.col("words")))).alias("form", "words"))

    def met(pattern: str, group: int, step: int, short: bool) -> DataFrame:
        """Places of items whose windows equal one that ``pattern`` cuts from a document every ``step`` words."""
        cut = F.regexp_extract_all(F.concat("words", F.lit(" ")), F.lit(pattern), F.lit(group))
        tiles = forms.select("id", (F.col("form") == 1).alias("merged"), F.posexplode(cut).alias("tile", "words"))
        tiles = tiles.select("id", "merged", "tile", F.xxhash64(F.rtrim("words")).alias("window"))
        return tiles.join(windows.where(F.col("short") == short), ["window", "merged"]).select(
            "id", "item", "merged", (F.col("tile") * step - F.col("item_at")).alias("at"))

    places = met(rf"(?:[^ ]+ ){{{WINDOW}}}", 0, WINDOW, False)
    if n_short:
        places = places.unionByName(met(rf"(?<![^ ])(?=((?:[^ ]+ ){{{WINDOW}}}))", 1, 1, True))
    places = places.distinct().groupBy("id").agg(F.collect_list(F.struct("item", "merged", "at")).alias("places")).withColumnRenamed("id", "found")

    known = own.join(places, F.col("id").eqNullSafe(F.col("found")))
    placed = _in_form(known.select("id", *_words(F.col("text")), F.explode("places").alias("place")).select("id", "template", "plain", "place.*"))
    items = items.withColumnsRenamed({"item": "known", "merged": "known_form"})
    return _confirmed(placed.join(items, F.col("item").eqNullSafe(F.col("known")) & (F.col("merged") == F.col("known_form")))).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "matched_words", "item_words", "changed_slots")


def _confirmed(placed: DataFrame) -> DataFrame:
    """Compare item and document word by word at the place found; keep the best place of each pair."""
    skipped, size = F.greatest(F.lit(0), -F.col("at")), F.size("item_template")
    part = lambda words, start: F.slice(words, start + 1, size)
    start = F.greatest(F.lit(0), F.col("at"))
    both = placed.select("id", "item", size.alias("item_words"), F.arrays_zip(
        part("item_template", skipped).alias("a"), part("template", start).alias("b"),
        part("item_plain", skipped).alias("x"), part("plain", start).alias("y")).alias("pairs"))
    same = both.withColumn("pairs", F.filter("pairs", lambda p: p["a"] == p["b"]))
    slots = F.filter("pairs", lambda p: p["a"].isin(*SLOTS))
    filled = same.withColumn("slots", F.array_distinct(F.transform(slots, lambda p: F.struct(F.lower(p["x"]).alias("x"), F.lower(p["y"]).alias("y")))))
    consistent = F.size(F.array_distinct(F.col("slots.x"))) == F.size("slots")
    enough = F.size("pairs") >= F.least(F.ceil(F.col("item_words") * MIN_SHARE), F.lit(MIN_WORDS))
    kept = filled.where(consistent & enough).select("id", "item", F.size("pairs").alias("matched_words"), "item_words",
                                                    F.size(F.filter("slots", lambda s: s["x"] != s["y"])).alias("changed_slots"))
    best = F.max_by(F.struct("matched_words", "item_words", "changed_slots"), F.struct("matched_words", -F.col("changed_slots"))).alias("best")
    return kept.groupBy("id", "item").agg(best).select("id", "item", "best.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was changed."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

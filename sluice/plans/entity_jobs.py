"""Entity-resolution jobs: match noisy product records against a catalog.

Inputs: ``resolved_records`` (the catalog), ``unresolved_records`` (records to
match), ``record_vectors`` (stored embeddings per record and side) and
``match_labels`` (steward verdicts).  The whole job retrieves the three most
similar catalog records per unresolved record, has a pluggable verifier judge
each pair, and keeps the most confident valid verdict.  Every step is a Spark
job; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from sluice.functions.records import (
    ATTRIBUTES,
    attrs_struct,
    normalized_text,
    normalized_upc,
    record_text,
    trigram_vectors,
)
from sluice.operators import graph, similarity, verify
from sluice.tables import arrow_fs, read_table, ship_package, work_dir

RESOLVED = "resolved"
UNRESOLVED = "unresolved"


# --------------------------------------------------------------------------- records


def load_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both record sets as ``side, record_id, text, attrs`` (values kept as given)."""
    def side(name: str, table: str) -> DataFrame:
        df = read_table(spark, base_dir, table)
        return df.select(
            F.lit(name).alias("side"),
            F.col("record_id").cast("bigint").alias("record_id"),
            record_text().alias("text"),
            attrs_struct().alias("attrs"),
        )

    return side(RESOLVED, "resolved_records").unionByName(side(UNRESOLVED, "unresolved_records"))


def read_records_csv(spark: SparkSession, path: str, side: str) -> DataFrame:
    """A record set delivered as CSV files with a header, shaped like :func:`load_records`.

    Every value is read as text and kept as written, with its white space, quotes
    and line breaks; an empty value is null. ``record_id`` must be a column, and
    all files of a folder have their columns in the same order.
    """
    df = spark.read.csv(path, header=True, multiLine=True, escape='"', lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    df = df.select(F.trim("record_id").cast("bigint").alias("record_id"), *(F.when(F.col(a) != "", F.col(a)).alias(a) for a in ATTRIBUTES))
    return df.select(F.lit(side).alias("side"), "record_id", record_text().alias("text"), attrs_struct().alias("attrs"))


def entity_record_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both record sets as searchable text plus attributes, one row per record."""
    return load_records(spark, base_dir)


def embed_records(records: DataFrame, keys: list[str], embedder=trigram_vectors, batch_size: int = 512) -> DataFrame:
    """``keys`` plus ``embedding array<float>`` for every row of ``records (keys…, text)``.

    ``embedder`` takes a list of texts and returns one vector per text (the
    default is the offline hashed-trigram embedder).  It runs on the executors
    over Arrow batches of ``batch_size`` records; nothing reaches the driver.
    """
    ship_package(records.sparkSession)
    from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

    staged = records.select(*keys, "text")
    schema = StructType([f for f in staged.schema.fields if f.name in keys] + [StructField("embedding", ArrayType(FloatType()))])

    def run(batches):
        for b in batches:
            for i in range(0, len(b), batch_size):
                part = b.iloc[i : i + batch_size]
                vecs = embedder(part["text"].fillna("").tolist())
                out = part[keys].copy()
                out["embedding"] = [list(map(float, v)) for v in vecs]
                yield out

    return staged.mapInPandas(run, schema)


def record_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """A vector per record of either side from the default offline embedder."""
    recs = load_records(spark, base_dir)
    return embed_records(recs, ["side", "record_id"])


# --------------------------------------------------------------------------- candidates


def vectors(spark: SparkSession, base_dir: str, side: str) -> DataFrame:
    v = read_table(spark, base_dir, "record_vectors").where(F.col("side") == side)
    return similarity.usable_vectors(v, "record_id", "embedding").dropDuplicates(["id"])


def candidates(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Exact top-k catalog candidates per unresolved record by cosine similarity."""
    pairs = similarity.topk_similar(vectors(spark, base_dir, UNRESOLVED), vectors(spark, base_dir, RESOLVED), k)
    return pairs.select(
        F.col("q_id").alias("unresolved_id"), "rank", F.col("i_id").alias("resolved_id"), "similarity"
    )


def candidate_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most similar catalog records per unresolved record (exact)."""
    return candidates(spark, base_dir)


def candidate_topk_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three close catalog records per unresolved record via the k-means index."""
    pairs = similarity.approx_topk_similar(
        vectors(spark, base_dir, UNRESOLVED), vectors(spark, base_dir, RESOLVED), k=3
    )
    return pairs.select(
        F.col("q_id").alias("unresolved_id"), "rank", F.col("i_id").alias("resolved_id"), "similarity"
    )


# --------------------------------------------------------------------------- verification


def _pairs_with_attrs(recs: DataFrame, cands: DataFrame) -> DataFrame:
    u = recs.where(F.col("side") == UNRESOLVED).select(F.col("record_id").alias("unresolved_id"), F.col("attrs").alias("unresolved_attrs"))
    r = recs.where(F.col("side") == RESOLVED).select(F.col("record_id").alias("resolved_id"), F.col("attrs").alias("resolved_attrs"))
    return cands.join(u, "unresolved_id", "left").join(r, "resolved_id", "left")


def judge_pairs(recs: DataFrame, cands: DataFrame, verifier=verify.attribute_verifier, store_dir: str | None = None) -> DataFrame:
    """Verdicts for candidate pairs of the records ``recs``, stored once per pair under ``store_dir``."""
    store = store_dir or work_dir(recs.sparkSession, "verdicts")
    verdicts = verify.verify_pairs(_pairs_with_attrs(recs, cands), verifier, store_dir=store)
    path = f"{store}/table"
    verdicts.write.mode("overwrite").parquet(path)
    return recs.sparkSession.read.parquet(path)


def judge_candidates(spark: SparkSession, base_dir: str, cands: DataFrame, verifier=verify.attribute_verifier,
                     store_dir: str | None = None) -> DataFrame:
    """:func:`judge_pairs` over the record tables."""
    return judge_pairs(load_records(spark, base_dir), cands, verifier, store_dir)


def pair_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """A validated verdict of the default verifier for every candidate pair."""
    return judge_candidates(spark, base_dir, candidates(spark, base_dir))


def best_matches(spark: SparkSession, base_dir: str, cands: DataFrame, verdicts: DataFrame,
                 min_confidence: float | None = None) -> DataFrame:
    """:func:`best_of` over the record tables."""
    return best_of(load_records(spark, base_dir), cands, verdicts, min_confidence)


def best_of(recs: DataFrame, cands: DataFrame, verdicts: DataFrame, min_confidence: float | None = None) -> DataFrame:
    """One row per unresolved record: the most confident valid verdict (ties to the
    better rank), with both records' texts."""
    scored = verdicts.where(F.col("valid")).join(cands.select("unresolved_id", "resolved_id", "rank"),
                                                 ["unresolved_id", "resolved_id"])
    if min_confidence is not None:
        scored = scored.where(F.col("confidence") >= min_confidence)
    row = F.struct("resolved_id", "similarity", "confidence", "reason")
    best = scored.groupBy("unresolved_id").agg(
        F.max_by(row, F.struct(F.col("confidence"), (-F.col("rank")).alias("r"))).alias("b")
    )
    u = recs.where(F.col("side") == UNRESOLVED).select(F.col("record_id").alias("unresolved_id"), F.col("text").alias("from"))
    r = recs.where(F.col("side") == RESOLVED).select(F.col("record_id").alias("_rid"), F.col("text").alias("to"))
    out = u.join(best, "unresolved_id", "left")
    out = out.join(r, out["b.resolved_id"] == r["_rid"], "left")
    return out.select(
        "unresolved_id",
        "from",
        "to",
        F.col("b.resolved_id").alias("resolved_id"),
        F.col("b.similarity").alias("similarity_score"),
        F.col("b.confidence").alias("confidence_score"),
        F.col("b.reason").alias("reason"),
    )


def entity_resolve(spark: SparkSession, base_dir: str, verifier=verify.attribute_verifier,
                   table: str = "entity_matches") -> DataFrame:
    """Whole job: candidates, verdicts, best match; saved as the named table
    ``table`` (replaced on each run) and exported as one CSV file."""
    root = work_dir(spark, "entity_resolve")
    cands = candidates(spark, base_dir)
    cands.write.parquet(f"{root}/candidates")
    cands = spark.read.parquet(f"{root}/candidates")
    verdicts = judge_candidates(spark, base_dir, cands, verifier, store_dir=f"{root}/verdicts")
    result = best_matches(spark, base_dir, cands, verdicts)
    result.write.format("parquet").mode("overwrite").option("path", f"{root}/matches").saveAsTable(table)
    matches = spark.read.table(table)
    export_csv(matches, f"{root}/matches.csv")
    return matches


def resolve_record_files(spark: SparkSession, resolved_csv: str, unresolved_csv: str, verifier=verify.attribute_verifier,
                         root: str | None = None) -> DataFrame:
    """The whole job from files to file: records read from CSV, embedded afresh, matched and verified.

    Gives one row per unresolved record, also exported as ``root``/matches.csv.
    """
    root = root or work_dir(spark, "record_files")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    recs = kept(read_records_csv(spark, resolved_csv, RESOLVED).unionByName(read_records_csv(spark, unresolved_csv, UNRESOLVED)), "records")
    embedded = kept(embed_records(recs, ["side", "record_id"]), "vectors")
    of = lambda side: similarity.usable_vectors(embedded.where(F.col("side") == side), "record_id", "embedding")
    pairs = similarity.topk_similar(of(UNRESOLVED), of(RESOLVED), 3)
    cands = kept(pairs.select(F.col("q_id").alias("unresolved_id"), "rank", F.col("i_id").alias("resolved_id"), "similarity"), "candidates")
    matches = kept(best_of(recs, cands, judge_pairs(recs, cands, verifier, f"{root}/verdicts")), "matches")
    export_csv(matches, f"{root}/matches.csv")
    return matches


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header at ``path``; returns the path.

    Parts are written in parallel. One executor then joins them as a stream of
    bytes and moves the whole file into place, so a lost executor leaves no half
    file and the driver sees no row.
    """
    ship_package(df.sparkSession)
    parts_dir = f"{path}.parts"
    df.write.mode("overwrite").csv(parts_dir, header=False, quoteAll=True, escape='"', emptyValue="", lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns) + "\n"

    def join(batches):
        import uuid

        import pyarrow.fs as pafs

        for batch in batches:
            fs, root = arrow_fs(parts_dir)
            _, target = arrow_fs(path)
            whole = f"{target}.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(whole) as out:
                out.write(header.encode())
                for part in sorted(i.path for i in fs.get_file_info(pafs.FileSelector(root)) if i.base_name.startswith("part-")):
                    with fs.open_input_stream(part) as source:
                        while chunk := source.read(1 << 20):
                            out.write(chunk)
            fs.move(whole, target)
            yield batch

    df.sparkSession.range(1).coalesce(1).mapInArrow(join, "id long").write.format("noop").mode("overwrite").save()
    return path


# --------------------------------------------------------------------------- labels and quality


def clean_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per unresolved record: latest label, ties to the smallest resolved id
    (null smallest), with repeat and conflict counts."""
    labels = read_table(spark, base_dir, "match_labels")
    rid = F.col("resolved_id")
    order = F.struct(F.col("labeled_at"), rid.isNull().alias("is_null"), (-rid).alias("neg_id"))
    return labels.groupBy("unresolved_id").agg(
        F.max_by(rid, order).alias("resolved_id"),
        F.count(F.lit(1)).alias("labels"),
        (F.count_distinct(rid) + F.max(rid.isNull().cast("int"))).alias("answers"),
    ).withColumn("conflicting", F.col("answers") > 1)


def label_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean steward answer per unresolved record with repeat and conflict counts."""
    return clean_labels(spark, base_dir).select("unresolved_id", "resolved_id", "labels", "answers", "conflicting")


def threshold_report(matches: DataFrame, labels: DataFrame) -> DataFrame:
    """How many matches each confidence threshold (0, 10, ... 100 %) accepts, and how many of them stewards confirm.

    ``matches`` is the result of a resolution, ``labels`` has one answer per
    record (null for no match). All thresholds are counted in one pass.
    """
    answer = labels.select("unresolved_id", F.col("resolved_id").alias("answer"))
    judged = matches.select("unresolved_id", "resolved_id", "confidence_score").join(answer, "unresolved_id")
    accepted = lambda pct: F.col("resolved_id").isNotNull() & (F.col("confidence_score") >= pct / 100)
    counts = F.array(*(F.struct(F.lit(pct).alias("threshold_pct"), F.count("*").alias("labelled"), F.count("answer").alias("matchable"),
                                F.count_if(accepted(pct)).alias("accepted"), F.count_if(accepted(pct) & (F.col("resolved_id") == F.col("answer"))).alias("correct"))
                       for pct in range(0, 101, 10)))
    return judged.agg(counts.alias("counts")).select(F.inline("counts")).withColumns({
        "precision": F.try_divide("correct", "accepted"), "recall": F.try_divide("correct", "matchable")})


def match_threshold_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the finished entity resolution at each confidence threshold."""
    return threshold_report(entity_resolve(spark, base_dir), clean_labels(spark, base_dir))


def candidate_recall_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall of the top-k candidates against clean steward labels, k = 1, 2, 3."""
    answers = clean_labels(spark, base_dir).where(F.col("resolved_id").isNotNull()).select(
        "unresolved_id", F.col("resolved_id").alias("answer")
    )
    cands = candidates(spark, base_dir)
    hit_rank = answers.join(cands, (answers["unresolved_id"] == cands["unresolved_id"]) & (answers["answer"] == cands["resolved_id"]), "left").select(
        answers["unresolved_id"], cands["rank"]
    )
    per_k = hit_rank.select(
        F.count(F.lit(1)).alias("labelled"),
        *[F.count_if(F.col("rank") <= k).alias(f"h{k}") for k in (1, 2, 3)],
    )
    rows = per_k.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col("labelled"), F.col(f"h{k}").cast("bigint").alias("hits")) for k in (1, 2, 3)]))
    )
    return rows.select(
        F.col("k").cast("int"), F.col("labelled").cast("bigint"), "hits",
        F.when(F.col("labelled") > 0, F.col("hits") / F.col("labelled")).alias("recall"),
    )


def upc_exact_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unresolved and catalog records carrying the same normalised barcode."""
    u = read_table(spark, base_dir, "unresolved_records").select(
        F.col("record_id").alias("unresolved_id"), normalized_upc(F.col("upc")).alias("upc")
    ).where(F.col("upc").isNotNull())
    r = read_table(spark, base_dir, "resolved_records").select(
        F.col("record_id").alias("resolved_id"), normalized_upc(F.col("upc")).alias("upc")
    ).where(F.col("upc").isNotNull())
    return u.join(r, "upc").select("unresolved_id", "resolved_id", "upc")


def catalog_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog records equal on all 8 attributes (trimmed, lower-cased, null = empty)
    to a record with a smaller id."""
    df = read_table(spark, base_dir, "resolved_records")
    key = F.struct(*[F.lower(F.trim(F.coalesce(F.col(a), F.lit("")))).alias(a) for a in ATTRIBUTES])
    keyed = df.select("record_id", key.alias("k"))
    firsts = keyed.groupBy("k").agg(F.min("record_id").alias("duplicate_of"))
    return keyed.join(firsts, "k").where(F.col("record_id") != F.col("duplicate_of")).select("record_id", "duplicate_of")


def vector_coverage_check(spark: SparkSession, base_dir: str, dim: int = 64, tolerance: float = 1e-3) -> DataFrame:
    """Issues between stored vectors and the record tables: missing, orphan,
    duplicate, bad_dim, zero, not_unit."""
    vecs = read_table(spark, base_dir, "record_vectors").select("side", "record_id", "embedding")
    recs = read_table(spark, base_dir, "resolved_records").select(F.lit(RESOLVED).alias("side"), "record_id").unionByName(
        read_table(spark, base_dir, "unresolved_records").select(F.lit(UNRESOLVED).alias("side"), "record_id")
    )
    keys = ["side", "record_id"]
    missing = recs.join(vecs.select(*keys), keys, "left_anti").select(*keys, F.lit("missing").alias("issue"))
    orphan = vecs.select(*keys).join(recs, keys, "left_anti").select(*keys, F.lit("orphan").alias("issue"))
    dup = vecs.groupBy(*keys).count().where(F.col("count") > 1).select(*keys, F.lit("duplicate").alias("issue"))
    e = F.col("embedding")
    norm = F.sqrt(F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    zero = F.forall(e, lambda x: x == 0)
    per_row = vecs.select(
        *keys,
        F.explode(
            F.array(
                F.when(F.size(e) != dim, F.lit("bad_dim")),
                F.when(zero, F.lit("zero")),
                F.when(~zero & (F.abs(norm - 1.0) > tolerance), F.lit("not_unit")),
            )
        ).alias("issue"),
    ).where(F.col("issue").isNotNull())
    return missing.unionByName(orphan).unionByName(dup).unionByName(per_row).distinct()


# --------------------------------------------------------------------------- grouping and learning


def unresolved_duplicate_groups(spark: SparkSession, base_dir: str, min_similarity: float = 0.98) -> DataFrame:
    """Connected groups of unresolved records linked by near-identical vectors
    (cosine >= ``min_similarity``) or equal normalised text."""
    recs = read_table(spark, base_dir, "unresolved_records")
    keyed = recs.select("record_id", normalized_text().alias("nt"))
    star = keyed.groupBy("nt").agg(F.min("record_id").alias("hub"))
    text_edges = keyed.join(star, "nt").select(F.col("record_id").alias("src"), F.col("hub").alias("dst"))
    v = vectors(spark, base_dir, UNRESOLVED).join(recs.select(F.col("record_id").alias("id")), "id", "left_semi")
    # Records with the same vector hang on the first of them, which alone is compared with others.
    firsts = v.groupBy("vec").agg(F.min("id").alias("hub"))
    copies = v.join(firsts, "vec").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    close = similarity.similar_pairs(firsts.select(F.col("hub").alias("id"), "vec"), min_similarity, forest=True)
    vec_edges = copies.unionByName(close.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    edges = text_edges.unionByName(vec_edges).where(F.col("src") != F.col("dst"))
    comps = graph.connected_components(edges)
    sized = comps.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("component")))
    return sized.where(F.col("group_size") >= 2).select(
        F.col("node").alias("record_id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )


def _pair_features(spark: SparkSession, base_dir: str, cands: DataFrame) -> DataFrame:
    """Numeric features of candidate pairs, all JVM expressions."""
    pairs = _pairs_with_attrs(load_records(spark, base_dir), cands)
    feats = [F.col("similarity"), F.col("rank").cast("double").alias("rank_f")]
    for a in ATTRIBUTES:
        x = F.lower(F.trim(F.coalesce(F.col(f"unresolved_attrs.{a}"), F.lit(""))))
        y = F.lower(F.trim(F.coalesce(F.col(f"resolved_attrs.{a}"), F.lit(""))))
        longest = F.greatest(F.length(x), F.length(y))
        sim = F.when(longest == 0, F.lit(0.0)).otherwise(1.0 - F.levenshtein(x, y) / longest)
        feats.append(sim.alias(f"sim_{a}"))
        feats.append(((x == "") | (y == "")).cast("double").alias(f"gap_{a}"))
    upc_eq = normalized_upc(F.col("unresolved_attrs.upc")) == normalized_upc(F.col("resolved_attrs.upc"))
    feats.append(F.coalesce(upc_eq, F.lit(False)).cast("double").alias("upc_equal"))
    return pairs.select("unresolved_id", "resolved_id", "rank", *feats)


def match_classifier_train(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn a match scorer from clean labels and score every candidate pair.

    Logistic regression (Spark ML) on pair features; records whose id is a
    multiple of 5 are held out.  The model and a report comparing its held-out
    hit rate with rank-1 cosine are saved under ``model_dir``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    root = model_dir or work_dir(spark, "match_classifier")
    cands = candidates(spark, base_dir)
    feats = _pair_features(spark, base_dir, cands)
    answers = clean_labels(spark, base_dir).select("unresolved_id", F.col("resolved_id").alias("answer"), F.lit(True).alias("labelled"))
    data = feats.join(answers, "unresolved_id", "left").select(
        "*",
        # A clean answer of null says that no record matches, which makes every pair a negative.
        F.when(F.col("labelled"), F.col("resolved_id").eqNullSafe(F.col("answer")).cast("double")).alias("label"),
        (F.col("labelled").isNotNull() & (F.pmod("unresolved_id", F.lit(5)) == 0)).alias("held_out"),
    )
    data.write.parquet(f"{root}/pairs")
    data = spark.read.parquet(f"{root}/pairs")
    feature_cols = [c for c in feats.columns if c not in ("unresolved_id", "resolved_id", "rank")]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = pipe.fit(train)
    model.write().overwrite().save(f"{root}/model")
    scored = model.transform(data).select(
        "unresolved_id", "resolved_id", "rank", "label", "held_out",
        vector_to_array("probability")[1].alias("match_probability"),
    )
    scored.write.parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    held = scored.where(F.col("held_out"))
    pick = held.groupBy("unresolved_id").agg(
        F.max_by("label", F.struct("match_probability", (-F.col("rank")).alias("r"))).alias("model_hit"),
        F.max(F.when(F.col("rank") == 1, F.col("label"))).alias("cosine_hit"),
    )
    pick.agg(
        F.count(F.lit(1)).alias("held_out_records"),
        F.sum("model_hit").alias("model_hits"),
        F.sum("cosine_hit").alias("cosine_rank1_hits"),
    ).write.mode("overwrite").json(f"{root}/report")
    return scored.select("unresolved_id", "resolved_id", "match_probability", F.col("held_out").cast("boolean"))


# --------------------------------------------------------------------------- plain SQL statements
# Plain SQL statements of what some of these jobs return, used by the tests to
# check the Spark plans against an independent engine over the same tables.

CLEAN_LABELS_SQL = """
WITH ranked AS (
  SELECT unresolved_id, resolved_id,
         row_number() OVER (PARTITION BY unresolved_id
                            ORDER BY labeled_at DESC, resolved_id ASC NULLS FIRST) AS rn
  FROM match_labels),
stats AS (
  SELECT unresolved_id, count(*) AS labels,
         count(DISTINCT resolved_id) + max(CASE WHEN resolved_id IS NULL THEN 1 ELSE 0 END) AS answers
  FROM match_labels GROUP BY unresolved_id)
SELECT s.unresolved_id, r.resolved_id, s.labels, s.answers, s.answers > 1 AS conflicting
FROM stats s JOIN ranked r ON r.unresolved_id = s.unresolved_id AND r.rn = 1
"""

CATALOG_DUPLICATES_SQL = """
WITH k AS (
  SELECT record_id,
         lower(trim(coalesce(product_name, ''))) AS a1, lower(trim(coalesce(brand, ''))) AS a2,
         lower(trim(coalesce(category, ''))) AS a3, lower(trim(coalesce(pack_size, ''))) AS a4,
         lower(trim(coalesce(abv, ''))) AS a5, lower(trim(coalesce(list_price, ''))) AS a6,
         lower(trim(coalesce(upc, ''))) AS a7, lower(trim(coalesce(country, ''))) AS a8
  FROM resolved_records),
g AS (SELECT record_id, min(record_id) OVER (PARTITION BY a1, a2, a3, a4, a5, a6, a7, a8) AS duplicate_of FROM k)
SELECT record_id, duplicate_of FROM g WHERE record_id <> duplicate_of
"""

UPC_MATCHES_SQL = """
WITH u AS (
  SELECT record_id AS unresolved_id, NULLIF(ltrim(regexp_replace(upc, '[^0-9]', '', 'g'), '0'), '') AS upc
  FROM unresolved_records),
r AS (
  SELECT record_id AS resolved_id, NULLIF(ltrim(regexp_replace(upc, '[^0-9]', '', 'g'), '0'), '') AS upc
  FROM resolved_records)
SELECT u.unresolved_id, r.resolved_id, u.upc FROM u JOIN r ON u.upc = r.upc
"""

VECTOR_ISSUES_SQL = """
WITH recs AS (
  SELECT 'resolved' AS side, record_id FROM resolved_records
  UNION ALL SELECT 'unresolved' AS side, record_id FROM unresolved_records),
v AS (SELECT side, record_id, embedding FROM record_vectors)
SELECT DISTINCT side, record_id, issue FROM (
  SELECT r.side, r.record_id, 'missing' AS issue FROM recs r
   WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.side = r.side AND v.record_id = r.record_id)
  UNION ALL SELECT v.side, v.record_id, 'orphan' FROM v
   WHERE NOT EXISTS (SELECT 1 FROM recs r WHERE r.side = v.side AND r.record_id = v.record_id)
  UNION ALL SELECT side, record_id, 'duplicate' FROM v GROUP BY side, record_id HAVING count(*) > 1
  UNION ALL SELECT side, record_id, 'bad_dim' FROM v WHERE len(embedding) <> 64
  UNION ALL SELECT side, record_id, 'zero' FROM v WHERE list_bool_and(list_transform(embedding, lambda x: x = 0))
  UNION ALL SELECT side, record_id, 'not_unit' FROM v
   WHERE NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
     AND abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1) > 0.001
)
"""

"""Assign a unique surrogate to each PII entity in a corpus and substitute it into the texts.

All mentions of an entity get the same surrogate, no two entities share one, and no surrogate equals
a value detected in the corpus. Candidates are generated in rounds. On a collision, one entity gets
the candidate and the others retry. Only mentions are involved in this step. Texts with mentions
are shuffled once; all other texts are never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tripflow.llm.corpus import doc_id, text_or_empty
from tripflow.llm.pii import detection, surrogates
from tripflow.llm.workspace import Workspace, keep
from tripflow.operators.columns import prevent_filter_pushdown
from tripflow.operators.joins import join_lookup

_ENTITY_COLUMNS = ["kind", "gender", "value"]
_INITIAL_ATTEMPTS = 2
_MAX_ATTEMPTS_PER_ROUND = 8


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Assign `row` ids and extract `names` and candidate `mentions` with the `gap` before each.

    Texts without mentions go in `clean_text`, so texts with and without can be read separately.
    """
    text, names = col("text"), col("names")
    docs_with_names = docs.select(
        doc_id(),
        text.cast("string"),
        detection.extract_names(text_or_empty()).alias("names"),
    )
    candidates = when(
        detection.may_have_mentions(text, names),
        detection.extract_candidates(text, names),
    )
    scanned_docs = prevent_filter_pushdown(
        prevent_filter_pushdown(docs_with_names, "names").withColumn(
            "found", candidates
        ),
        "found",
    )

    def build_mention_struct(mention: Column, gap: Column) -> Column:
        return struct(mention.alias("mention"), F.length(gap).alias("gap"))

    has_mentions = (size("found") > 0).eqNullSafe(True)
    gaps = F.slice(detection.split_around_candidates(text, names), 1, size("found"))
    return scanned_docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        has_mentions.alias("has_mentions"),
        when(~has_mentions, text).alias("clean_text"),
        when(has_mentions, text).alias("text"),
        names,
        when(has_mentions, zip_with("found", gaps, build_mention_struct)).alias(
            "mentions"
        ),
    )


def _explode_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per candidate mention with its index (`place`) and resolved entity, if any."""

    def explode_with_index(column: str) -> DataFrame:
        exploded = texts.select("row", posexplode(column).alias("place", "entry"))
        return exploded.select("row", "place", "entry.*")

    return detection.resolve_entities(
        explode_with_index("mentions"), explode_with_index("names")
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, workspace: Workspace
) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `gender`, `value`)."""
    pending = workspace.store(
        entities.select(*_ENTITY_COLUMNS)
        .distinct()
        .withColumn("script", surrogates.detect_script(col("value")))
        .withColumn(
            "seed", surrogates.hmac_sha256(key, concat_ws(":", *_ENTITY_COLUMNS))
        )
    )
    reserved_values = pending.select(col("value").alias("surrogate"))
    candidate_expr = surrogates.generate_surrogate(key, col("attempt"))
    assignments = []
    attempts = range(_INITIAL_ATTEMPTS)
    while True:
        entity_attempts = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = workspace.store(
            entity_attempts.withColumn("surrogate", candidate_expr)
        )
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min(struct("attempt", "seed", *_ENTITY_COLUMNS)).alias("claim")
        )
        available = unique_candidates.join(
            reserved_values, "surrogate", "left_anti"
        ).select("surrogate", "claim.*")
        first_available = min_by("surrogate", "attempt").alias("surrogate")
        assignments.append(
            workspace.store(available.groupBy(*_ENTITY_COLUMNS).agg(first_available))
        )
        pending, pending_count = workspace.store_and_count(
            pending.join(assignments[-1], _ENTITY_COLUMNS, "left_anti")
        )
        if not pending_count:
            return reduce(DataFrame.unionByName, assignments)
        reserved_values = reserved_values.unionByName(
            assignments[-1].select("surrogate")
        )
        attempts = range(attempts.stop, attempts.stop + _MAX_ATTEMPTS_PER_ROUND)


def _build_replacements(texts: DataFrame, key: bytes) -> DataFrame:
    """Return each `row` that has mentions with its replacements (`swaps`) in text order.

    A candidate word that is not a name has a null `kind` and is replaced with itself.
    """
    with Workspace(texts.sparkSession, "pseudonyms") as workspace:
        mentions = workspace.store(_explode_mentions(texts))
        mention = col("mention")
        length = F.length("mention")
        kind = col("kind")
        pii_mentions = mentions.where(kind.isNotNull())
        end_offset = F.sum(col("gap") + length).over(
            Window.partitionBy("row").orderBy("place")
        )
        replacement = struct(
            (col("end") - length).alias("start"), "end", "kind", "surrogate"
        )
        replacements_by_row = (
            join_lookup(
                pii_mentions,
                assign_surrogates(pii_mentions, key, workspace),
                _ENTITY_COLUMNS,
            )
            .withColumn(
                "surrogate",
                surrogates.match_mention_format(col("surrogate"), mention, kind),
            )
            .unionByName(mentions.where(kind.isNull()).withColumn("surrogate", mention))
            .withColumn("end", end_offset)
            .groupBy("row")
            .agg(sort_array(collect_list(replacement)).alias("swaps"))
        )
        return keep(replacements_by_row, "replacements")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymised `text` and the replaced `entities` for every input row.

    Emails, IP addresses, IBANs, card, social security and phone numbers, and personal names are
    replaced throughout texts of any length. Each entry in `entities` has `start` and `end` code
    point offsets into the original text, a `kind` and a `surrogate`. Null or empty texts are
    returned unchanged with no entities. Duplicate rows get identical results, and ids may be null.

    The result depends on `key` and the corpus, but not on row order: surrogate collisions are
    resolved by earliest attempt, then smallest HMAC. The key appears in the query plan, so event
    logs must be protected like the key itself.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    texts = keep(_scan_documents(docs), "scanned-texts")
    gaps = detection.split_around_candidates(col("text"), col("names"))
    segments = zip_with(
        gaps, "swaps.surrogate", lambda gap, surrogate: concat_ws("", gap, surrogate)
    )
    entities = F.filter(
        "swaps", lambda replacement: replacement.kind.isNotNull()
    ).alias("entities")
    pseudonymised_docs = (
        texts.where("has_mentions")
        .join(_build_replacements(texts, key), "row")
        .select("doc_id", array_join(segments, "").alias("text"), entities)
    )
    return pseudonymised_docs.union(
        texts.where("NOT has_mentions").select("doc_id", "clean_text", array())
    )

"""Entity resolution: distinguish duplicate persons and companies from those that just share a name.

Two names are *similar* if they differ by at most one typo after normalizing spelling and legal
form. A name match alone never merges rows: they must also share *traces*, the features used for
matching. These are boards and held companies for persons, and directors and held companies for
companies.

Traces are weighted by inverse frequency, and a pair's score is the sum of its shared trace weights.
The more rows share a name, the higher the score required to rule out a chance match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    col,
    count,
    expr,
    length,
    regexp_replace,
    xxhash64,
)

from stakebook.functions.names import name_key
from stakebook.operators.graphs import connected_components
from stakebook.operators.groups import lookup_join, union_all, with_group_aggregates
from stakebook.operators.ordered import Sliced
from stakebook.operators.sieves import Sieve
from stakebook.operators.tiles import tiled_join
from stakebook.plans.entities.hierarchy import get_entity_names
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage, stage_counted, stage_with_metrics

_ENTITY_KEY_COLUMNS = ["entity_kind", "entity_id"]
_NAME_KEY_COLUMNS = ["entity_kind", "name_key"]
_TRACE_KEY_COLUMNS = ["entity_kind", "trace"]
# Short hashes are cheaper to shuffle. Pairs caused by collisions are verified like any other.
_HASH_BITS = 48


def _deletion_hashes_sql(text_sql: str, hash_template: str = "xxhash64({})") -> str:
    """Build SQL that hashes a string and each of its single-character deletion variants."""
    variant_sql = f"substring({text_sql}, 1, at) || substring({text_sql}, at + 2)"
    return f"transform(sequence(0, length({text_sql})), at -> {hash_template.format(variant_sql)})"


def _hash_name_variants(name_col: str) -> Column:
    """Hash the deletion variants of the full name, and of each word paired with the other words."""
    words_sql = f"split({name_col}, ' ')"
    other_words_sql = f"slice({words_sql}, 1, place), slice({words_sql}, place + 2, size({words_sql}))"
    word_hashes_sql = f"""flatten(zip_with(
        {words_sql},
        transform({words_sql}, (word, place) -> xxhash64({other_words_sql})),
        (word, others) -> {_deletion_hashes_sql("word", "xxhash64(others, {})")}))"""
    return expr(f"concat({_deletion_hashes_sql(name_col)}, {word_hashes_sql})")


def _find_candidate_name_pairs(names: DataFrame) -> DataFrame:
    """Return ``entity_kind, name_key, other_key`` for name pairs that share a deletion variant.

    Such names have the same words, in any order, after deleting at most one character from each.
    Most variants belong to a single name, so the hashes alone are counted first and names are
    shuffled only for hashes that occur more than once.
    """
    hash_template = (
        f"xxhash64(entity_kind, sort_array(split({{}}, ' '))) & {(1 << _HASH_BITS) - 1}"
    )
    hashes_sql = f"explode(array_distinct({_deletion_hashes_sql('name_key', hash_template)})) AS shortened"
    variants = names.selectExpr(*_NAME_KEY_COLUMNS, hashes_sql)
    hash_counts = (
        variants.select("shortened")
        .repartition("shortened")
        .groupBy("shortened")
        .count()
    )
    shared_hashes = Sieve.of(hash_counts.filter("count > 1").select("shortened"))
    variants = stage(shared_hashes.sift(variants, "shortened"))
    other_variants = variants.withColumnRenamed("name_key", "other_key").hint("merge")
    pairs = stage(
        variants.join(other_variants, ["entity_kind", "shortened"])
        .filter("name_key < other_key")
        .select(*_NAME_KEY_COLUMNS, "other_key")
        .distinct()
    )
    return pairs.filter(
        arrays_overlap(
            _hash_name_variants("name_key"), _hash_name_variants("other_key")
        )
    )


def _is_typo(left_sql: str, right_sql: str) -> Column:
    is_anagram_sql = (
        f"sort_array(split({left_sql}, '')) = sort_array(split({right_sql}, ''))"
    )
    return expr(f"levenshtein({left_sql}, {right_sql}, 1) = 1 OR {is_anagram_sql}")


def _find_similar_names(names: DataFrame, min_length: int) -> DataFrame:
    """Return ``entity_kind, name_key, other_key`` for names one typo apart, in both directions.

    Names that differ by one inserted, substituted or moved character share a deletion variant. A
    typo can also change a word's position in the sorted key, so variants are generated per word as
    well, paired with the other words. Differing digits are not typos: "Fund 2" is not "Fund 3".
    """
    candidates = _find_candidate_name_pairs(
        names.filter(length("name_key") >= min_length)
    )
    key_cols = "name_key", "other_key"
    word_diff_template = "array_join(array_except(split({}, ' '), split({}, ' ')), ' ')"
    is_single_typo = _is_typo(*key_cols) | _is_typo(
        word_diff_template.format(*key_cols), word_diff_template.format(*key_cols[::-1])
    )
    digits, other_digits = (
        regexp_replace(key_col, "[^0-9]", "") for key_col in key_cols
    )
    typo_pairs = stage(candidates.filter(is_single_typo & (digits == other_digits)))
    reversed_pairs = typo_pairs.select("entity_kind", "other_key", "name_key")
    return stage(typo_pairs.union(reversed_pairs))


def _weight_shared_traces(
    register: Register,
    entities: DataFrame,
    entity_counts: dict,
    ambiguous_entities: DataFrame,
) -> DataFrame:
    """Join ``ambiguous_entities`` to each trace they share with any other of the ``entities``.

    A trace's ``weight`` is the negative log probability that another entity has it.
    """
    directorships = register.directorships
    lots = register.long_lots
    explode_kinds_sql = "explode(array('person', 'company'))"
    raw_traces = union_all(
        df.toDF(*_ENTITY_KEY_COLUMNS, "trace")
        for df in (
            directorships.selectExpr("'person'", "person_id", "'board ' || company_id"),
            directorships.selectExpr(
                "'company'", "company_id", "'director ' || person_id"
            ),
            lots.selectExpr(explode_kinds_sql, "owner_id", "'lot ' || company_id"),
        )
    )
    traces = stage(
        lookup_join(
            raw_traces,
            entities.select(_ENTITY_KEY_COLUMNS),
            _ENTITY_KEY_COLUMNS,
            "left_semi",
        ).distinct()
    )
    entity_count_sql = f"if(entity_kind = 'person', {entity_counts['person']}D, {entity_counts['company']}D)"
    weights = traces.groupBy(*_TRACE_KEY_COLUMNS).count().filter("count > 1")
    weights = weights.selectExpr(
        *_TRACE_KEY_COLUMNS, f"ln({entity_count_sql} / (count - 1)) AS weight"
    )
    ambiguous_entities, ambiguous_count = stage_counted(ambiguous_entities)
    candidate_traces = Sieve.of(
        ambiguous_entities.select(_ENTITY_KEY_COLUMNS), ambiguous_count
    ).sift(traces, *_ENTITY_KEY_COLUMNS)
    return lookup_join(
        lookup_join(candidate_traces, weights, _TRACE_KEY_COLUMNS),
        ambiguous_entities,
        _ENTITY_KEY_COLUMNS,
    )


def _find_matching_pairs(traces: DataFrame, similar_names: DataFrame) -> DataFrame:
    """Return ``entity_kind, entity_id, other_id`` for similar names with enough shared weight.

    Uses prefix filtering: a matching pair's rarest shared trace, plus all more common traces, must
    reach the ``needed`` weight. Only those traces are used as join keys, so a widely held company
    does not generate candidate pairs.
    """
    sorted_traces = Sliced.cut(traces, _ENTITY_KEY_COLUMNS, ["weight", "trace"])
    prefix_traces = sorted_traces.running_sum(at_most=col("weight")).filter(
        "at_most >= needed"
    )
    prefix_traces = stage(
        prefix_traces.select(
            *_TRACE_KEY_COLUMNS, "name_key", "entity_id", "needed", "total"
        )
    )
    other_prefix_traces = prefix_traces.toDF(
        *_TRACE_KEY_COLUMNS, "other_key", "other_id", "other_needed", "other_total"
    )
    candidates = stage(
        tiled_join(
            prefix_traces.join(similar_names, _NAME_KEY_COLUMNS),
            other_prefix_traces,
            [*_TRACE_KEY_COLUMNS, "other_key"],
        )
        .filter("entity_id > other_id")
        .selectExpr(
            *_ENTITY_KEY_COLUMNS,
            "other_id",
            "greatest(needed, other_needed, least(total, other_total) / 2) AS needed",
        )
        .distinct()
    )
    weights = sorted_traces.rows.select(*_ENTITY_KEY_COLUMNS, "trace", "weight")
    other_traces = weights.selectExpr(*_TRACE_KEY_COLUMNS, "entity_id AS other_id")
    return (
        tiled_join(candidates, weights, _ENTITY_KEY_COLUMNS)
        .join(other_traces, [*_TRACE_KEY_COLUMNS, "other_id"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.sum("weight").alias("shared"))
        .filter("shared >= needed")
        .select(*_ENTITY_KEY_COLUMNS, "other_id")
    )


def entity_resolution(
    spark: SparkSession,
    source: Source,
    max_chance: float = 0.01,
    min_slip_length: int = 1,
) -> DataFrame:
    """Return every person and company with the ``resolved_id`` of its canonical entity.

    ``verdict`` is ``duplicate`` if other rows are the same entity (``rows`` is the cluster size),
    ``namesake`` if other rows only share the name, and ``unique`` otherwise.

    ``max_chance`` bounds the probability that a row shares its traces with a similarly named row
    by chance; lower it to merge fewer rows. Large portfolios always overlap a little, so the shared
    traces must also reach half the smaller of the two rows' total weights. By default, names of any
    length may differ by one typo; raise ``min_slip_length`` to require exact matches for shorter
    names.
    """
    register = open_register(spark, source)
    entities, entity_counts = stage_with_metrics(
        get_entity_names(register).withColumn("name_key", name_key("entity_name")),
        person=expr("count_if(entity_kind = 'person')"),
        company=expr("count_if(entity_kind = 'company')"),
    )
    name_counts = stage(
        entities.groupBy(*_NAME_KEY_COLUMNS).agg(count("*").alias("bearers"))
    )
    typo_pairs = _find_similar_names(name_counts, min_slip_length)
    # Drop names that occur once and have no similar name, since they cannot match anything.
    name_counts = Sieve.of(typo_pairs.select(_NAME_KEY_COLUMNS)).flag(
        name_counts, "has_like", *_NAME_KEY_COLUMNS
    )
    name_counts = stage(name_counts.filter("bearers > 1 OR has_like").drop("has_like"))
    similar_names = typo_pairs.union(name_counts.select(*_NAME_KEY_COLUMNS, "name_key"))
    match_thresholds = (
        similar_names.join(
            name_counts.withColumnRenamed("name_key", "other_key"),
            ["entity_kind", "other_key"],
        )
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(expr("sum(bearers) - 1 AS rivals"))
        .filter("rivals > 0")
        .selectExpr(*_NAME_KEY_COLUMNS, f"ln(rivals / {max_chance}D) AS needed")
    )
    ambiguous_entities = lookup_join(
        entities.drop("entity_name"), match_thresholds, _NAME_KEY_COLUMNS
    )
    traces = stage(
        _weight_shared_traces(register, entities, entity_counts, ambiguous_entities)
    )

    # Link rows with identical name keys and traces to the lowest id, which represents the group.
    profiles = traces.groupBy(*_ENTITY_KEY_COLUMNS, "name_key", "needed").agg(
        F.sum("weight").alias("total"), bit_xor(xxhash64("trace")).alias("profile")
    )
    profiles = stage(profiles.filter("total >= needed"))
    profiles = with_group_aggregates(
        profiles, [*_NAME_KEY_COLUMNS, "profile"], other_id=(F.min, "entity_id")
    )
    representatives = profiles.filter("entity_id = other_id").select(
        *_ENTITY_KEY_COLUMNS, "total"
    )
    exact_duplicates = profiles.filter("entity_id != other_id").select(
        *_ENTITY_KEY_COLUMNS, "other_id"
    )
    edges = exact_duplicates.union(
        _find_matching_pairs(
            lookup_join(traces, representatives, _ENTITY_KEY_COLUMNS), similar_names
        )
    ).selectExpr(
        "struct(entity_kind, entity_id) AS source",
        "struct(entity_kind, other_id AS entity_id) AS target",
    )
    clusters = connected_components(edges).selectExpr(
        "node.*", "component.entity_id AS first_id", "size"
    )
    named_entities = lookup_join(
        entities.filter("name_key IS NOT NULL"), name_counts, _NAME_KEY_COLUMNS, "left"
    )
    return named_entities.join(clusters, _ENTITY_KEY_COLUMNS, "left").selectExpr(
        *_ENTITY_KEY_COLUMNS,
        "entity_name",
        "coalesce(first_id, entity_id) AS resolved_id",
        "coalesce(size, 1) AS rows",
        "CASE WHEN size > 1 THEN 'duplicate' WHEN bearers > 1 THEN 'namesake' ELSE 'unique' END"
        " AS verdict",
    )

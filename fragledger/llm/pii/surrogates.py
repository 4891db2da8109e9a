"""Replace PII with keyed surrogates of the same kind, gender, script and format.

All mentions of an entity in the corpus map to one surrogate, seeded by an HMAC of the entity.
Generation is retried on collision with a real entity or another surrogate, so distinct entities
stay distinct and no real entity is used as a surrogate. Documents without PII skip the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.llm.frames import columns_except, text_or_empty, with_struct_fields
from fragledger.llm.pii.characters import hmac_sha256
from fragledger.llm.pii.kinds import (
    PII_KINDS,
    NAME_KIND,
    SurrogateRequest,
    classify_mention,
    dispatch_by_kind,
)
from fragledger.llm.pii.names import (
    FEMALE,
    MALE,
    PERSON_PATTERN,
    extract_given_names,
    extract_name_words,
)
from fragledger.operators.joins import look_up
from fragledger.operators.ordering import cumulative_frame
from fragledger.workspace import discard, materialize, materialize_measured

_MAX_ATTEMPTS = 64
_OPENS = r"(?<![\p{LC}\p{Nd}])(?:"
_CLOSES = r")(?![\p{LC}\p{Nd}])"
_NON_NAME_PATTERN = "|".join(
    kind.pattern for label, kind in PII_KINDS.items() if label != NAME_KIND
)
_OUTPUT_COLUMNS = ("n_replaced", "replacements")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize ``text``, and add ``n_replaced`` and ``replacements`` (kind, start, length).

    Detects names, street, e-mail and IP addresses, phone, card, account and social security
    numbers, passwords and access keys. Numbers that fail their checksum are unchanged. Positions
    are zero-based code point offsets into the new text. The result is deterministic for a given
    ``key`` and corpus. Keep the key, and any query plans that contain it, secret.

    Texts are never truncated; null and empty texts are unchanged. Every row is returned with its
    other columns, including duplicate rows and null ids. If two entities collide on a surrogate,
    it is assigned to the one that sorts first. Empty input produces empty output.
    """
    input_columns = columns_except(docs, _OUTPUT_COLUMNS)
    has_pii = text_or_empty().rlike(
        f"{_OPENS}{_NON_NAME_PATTERN}|{PERSON_PATTERN}{_CLOSES}"
    )
    pii_docs = materialize(
        docs.filter(has_pii).select(
            F.monotonically_increasing_id().alias("row_no"),
            F.struct(*input_columns).alias("row"),
        )
    )
    mentions = materialize(_extract_mentions(pii_docs.select("row_no", "row.text")))
    surrogates = assign_surrogates(mentions.filter(F.col("kind").isNotNull()), key)

    without_text = pii_docs.withColumn("row", F.col("row").withField("text", F.lit("")))
    pseudonymized = (
        without_text.join(_apply_surrogates(mentions, surrogates), "row_no")
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .select(
            "row.*",
            F.size("replacements").cast("long").alias("n_replaced"),
            "replacements",
        )
    )
    return pseudonymized.union(
        docs.filter(~has_pii).select(*input_columns, F.lit(0), F.array())
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each (``kind``, ``identity``) pair in the mentions."""
    entities = mentions.groupBy("kind", "identity").agg(
        F.min("gender").alias("gender"),
        F.lit(None).cast("string").alias("surrogate"),
        F.lit(0).alias("attempt"),
    )
    # The attempt is a column, so all iterations reuse one large expression and its generated code.
    request = SurrogateRequest(*map(F.col, SurrogateRequest._fields))
    candidate = dispatch_by_kind(lambda kind: kind.invent(request))
    for _ in range(_MAX_ATTEMPTS):
        updated_entities, metrics = materialize_measured(
            _assign_pending_surrogates(entities, key, candidate),
            waiting=F.count_if(F.isnull("surrogate")),
        )
        discard(entities)
        entities = updated_entities
        if not metrics["waiting"]:
            return entities.drop("gender", "attempt")
    raise RuntimeError(
        f"{metrics['waiting']} entities have a format with no free value left"
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Split texts into numbered parts: each ``mention`` with its preceding ``gap``, then the tail."""
    person_mentions = F.array_join(
        F.regexp_extract_all("text", F.lit(_OPENS + PERSON_PATTERN + _CLOSES), 0), "\n"
    )
    names = F.array_join(
        F.sort_array(extract_name_words(F.col("people")), asc=False), "|"
    )
    name_pattern = F.format_string(r"|(?=\p{Lu})(?:%s|%s)", names, F.upper(names))
    name_pattern_or_null = F.when(names != "", name_pattern)
    derived_columns = {
        "pattern": F.concat_ws(
            "", F.lit(_OPENS + _NON_NAME_PATTERN), name_pattern_or_null, F.lit(_CLOSES)
        )
    } | {
        gender: extract_given_names(F.col("people"), gender)
        for gender in (FEMALE, MALE)
    }
    parts = F.arrays_zip(
        F.split("text", F.col("pattern")).alias("gap"),
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("mention"),
    )
    mention = F.col("mention")
    gender_cases = (
        F.when(F.array_contains(gender, mention), gender) for gender in (FEMALE, MALE)
    )
    with_people = with_struct_fields(texts, F.struct(person_mentions), ["people"])
    return (
        with_struct_fields(
            with_people, F.struct(*derived_columns.values()), list(derived_columns)
        )
        .select("row_no", FEMALE, MALE, F.posexplode(parts).alias("part_no", "part"))
        .select("*", "part.*")
        .select(
            "row_no",
            "part_no",
            "gap",
            "mention",
            F.coalesce(*gender_cases).alias("gender"),
        )
        .withColumn("kind", classify_mention(mention))
        .withColumn("identity", dispatch_by_kind(lambda kind: kind.identity(mention)))
    )


def _assign_pending_surrogates(
    entities: DataFrame, key: str, candidate: Column
) -> DataFrame:
    """Try one candidate per pending entity. Real entities and assigned surrogates take precedence."""
    message = F.concat_ws("|", "attempt", "kind", "identity")
    proposed_surrogate = F.coalesce("surrogate", candidate)
    claims = F.posexplode(F.array("identity", proposed_surrogate)).alias(
        "is_draw", "claim"
    )
    collision_window = Window.partitionBy("kind", "claim").orderBy(
        "is_draw", F.isnull("surrogate"), "identity"
    )
    assigned_surrogate = F.when(
        F.row_number().over(collision_window) == 1, F.col("claim")
    )
    return (
        entities.withColumn("seed", hmac_sha256(key.encode(), message))
        .select(*entities.columns, claims)
        .withColumns({"surrogate": assigned_surrogate, "attempt": F.col("attempt") + 1})
        .filter("is_draw = 1")
        .select(*entities.columns)
    )


def _apply_surrogates(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Reassemble each text with its surrogates and record the replacement spans."""
    formatted_surrogate = dispatch_by_kind(
        lambda kind: kind.write(F.col("mention"), F.col("surrogate"))
    )
    parts = look_up(mentions, surrogates, ["kind", "identity"], "left").select(
        "row_no",
        "part_no",
        "kind",
        "gap",
        F.coalesce(formatted_surrogate, "mention", F.lit("")).alias("new"),
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("row_no").orderBy("part_no")
    )
    end = F.sum(F.length("gap") + F.length("new")).over(cumulative_window)
    span = F.struct("kind", "start", F.length("new").alias("length"))
    return (
        parts.withColumn("start", end - F.length("new"))
        .groupBy("row_no")
        .agg(
            F.array_join(_collect_ordered(F.concat("gap", "new")), "").alias("text"),
            F.filter(_collect_ordered(span), lambda x: x.kind.isNotNull()).alias(
                "replacements"
            ),
        )
    )


def _collect_ordered(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("part_no", value.alias("value"))))[
        "value"
    ]

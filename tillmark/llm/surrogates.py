"""Replacing personal data by keyed look-alikes, so that a text still reads naturally and refers consistently.

Within a corpus, equal values get the same surrogate, different values get different ones, and no surrogate is a
value found in it. Everything is built-in functions, and documents without personal data are never shuffled.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    upper,
    when,
    zip_with,
)

from tillmark.llm import personal_data
from tillmark.llm.columns import named, unpack_row, pack_row
from tillmark.llm.skew import salted_join
from tillmark.sources.schemas import quoted
from tillmark.sources.scratch import materialize


def replace_personal_data(
    documents: DataFrame, key: str, text_column: str = "text", attempts: int = 12
) -> DataFrame:
    """The documents with surrogates in their text, and their number in ``n_replaced``.

    Found are e-mail and IPv4 addresses, phone, card and social security numbers, IBANs, and names in Latin,
    Cyrillic or Greek script. Names are replaced word by word, so "Anna Weber", "Mrs Weber" and a later "Weber"
    stay one person. Keep ``key`` secret, and query plans too, which hold a digest of it: with either, guesses at
    the originals can be tested. A value that finds no free look-alike in ``attempts`` tries gets a tag such as
    ``[phone-3f9a...]``, which is as consistent and distinct.

    Every row comes back, repeated ones too, with all its other columns whatever they are called; only an earlier
    ``n_replaced`` is overwritten. Null, empty and clean texts are unchanged, texts of any length are read whole,
    and an empty table stays empty.
    """
    if not key:
        raise ValueError("surrogates need a key")
    rows = documents.select(pack_row(), named(text_column).cast("string").alias("text"))
    is_affected = personal_data.has_personal_data(col("text"))
    clean = unpack_row(rows.filter(~is_affected), {"n_replaced": lit(0)})

    # Stored, so that a document keeps its serial number when a task is run again.
    added = {
        "serial": monotonically_increasing_id(),
        "names": personal_data.extract_name_words(col("text")),
    }
    affected = (
        materialize(rows.filter(is_affected).withColumns(added).drop("text"))
        .withColumn("text", col("row").getField(text_column).cast("string"))
        .withColumn("pattern", personal_data.build_mention_pattern(col("names.word")))
    )
    mentions = materialize(_extract_mentions(affected))
    table = build_surrogate_table(
        _get_distinct_entities(affected, mentions), key, attempts
    )
    written = when(col("is_tag"), col("surrogate")).otherwise(
        personal_data.match_mention_format(
            col("mention"), col("kind"), col("surrogate")
        )
    )
    replacements = (
        salted_join(mentions, table, "entity", spread_by="serial")
        .groupBy("serial")
        .agg(
            sort_array(collect_list(struct("place", written.alias("written"))))[
                "written"
            ].alias("surrogates")
        )
    )
    surrogates = coalesce("surrogates", array())
    pieces = zip_with(
        split("text", col("pattern")),
        surrogates,
        lambda gap, new: concat_ws("", gap, new),
    )
    rewritten = affected.join(replacements, "serial", "left").withColumn(
        "row", col("row").withField(quoted(text_column), array_join(pieces, ""))
    )
    return clean.union(unpack_row(rewritten, {"n_replaced": size(surrogates)}))


def build_surrogate_table(entities: DataFrame, key: str, attempts: int) -> DataFrame:
    """For each row of ``entity``, ``kind``, ``value``, ``role`` and ``size``, a ``surrogate`` that no other has.

    In each attempt the entities still waiting claim a look-alike. A claim fails if it names a real value or an
    earlier surrogate, and of equal claims the lowest seed wins, so the outcome does not depend on row order.
    """
    waiting = materialize(entities)
    columns = waiting.columns
    look_alike = personal_data.generate_surrogate(
        *map(col, ("kind", "value", "role", "seed", "attempt"))
    )
    taken = waiting.select(col("entity").alias("claim"))
    settled = []
    for attempt in range(attempts):
        if waiting.isEmpty():
            break
        claims = (
            waiting.withColumns(
                {"attempt": lit(attempt), "seed": _entity_seed(key, attempt)}
            )
            .withColumn("surrogate", look_alike)
            .withColumn("claim", _entity_key(col("kind"), col("surrogate")))
        )
        rivals = claims.select("claim", "seed").union(taken.select("claim", lit("")))
        winners = (
            rivals.groupBy("claim")
            .agg(F.min("seed").alias("seed"))
            .filter(col("seed") != "")
        )
        judged = materialize(
            claims.join(winners.select("seed", lit(True).alias("won")), "seed", "left")
        )
        settled.append(
            judged.filter("won").select(
                "entity", "size", "surrogate", lit(False).alias("is_tag")
            )
        )
        taken = taken.union(judged.filter("won").select("claim"))
        waiting = judged.filter(col("won").isNull()).select(columns)
    tag = format_string("[%s-%s]", "kind", left(_entity_seed(key, attempts), lit(32)))
    tagged = waiting.select(
        "entity", "size", tag.alias("surrogate"), lit(True).alias("is_tag")
    )
    return reduce(DataFrame.union, settled, tagged)


def _extract_mentions(affected: DataFrame) -> DataFrame:
    found = posexplode(regexp_extract_all("text", col("pattern"), 0)).alias(
        "place", "mention"
    )
    return (
        affected.select("serial", found)
        .withColumn("kind", personal_data.classify_mention(col("mention")))
        .withColumn(
            "value", personal_data.normalise_mention(col("kind"), col("mention"))
        )
        .withColumn("entity", _entity_key(col("kind"), col("value")))
    )


def _get_distinct_entities(affected: DataFrame, mentions: DataFrame) -> DataFrame:
    """The distinct values. A word that has several roles in the corpus takes the first in alphabetical order."""
    words = affected.select(inline("names"))
    # Capitals can lose a distinction, as in Weiß and WEISS.
    spellings = explode(array(lower("word"), lower(upper("word"))))
    roles = words.select(
        lit(personal_data.NAME_KIND).alias("kind"), spellings.alias("value"), "role"
    )
    return (
        mentions.select("kind", "value", "place")
        .unionByName(roles, allowMissingColumns=True)
        .groupBy("kind", "value")
        .agg(F.min("role").alias("role"), count("place").alias("size"))
        .withColumn("entity", _entity_key(col("kind"), col("value")))
    )


def _entity_key(kind: Column, value: Column) -> Column:
    return concat_ws(":", kind, value)


def _entity_seed(key: str, attempt: int) -> Column:
    """A keyed hash of the entity, nested as in HMAC."""
    inner, outer = (
        hashlib.sha256(f"{side}:{attempt}:{key}".encode()).hexdigest()
        for side in ("inner", "outer")
    )
    return sha2(concat(lit(outer), sha2(concat(lit(inner), "entity"), 256)), 256)

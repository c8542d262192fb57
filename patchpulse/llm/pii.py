"""Surrogates for personal data: every entity is replaced by an invented one of the same kind.

Found are e-mail addresses, IPv4 addresses, phone, card, bank account and social
security numbers, access keys and other long hexadecimal secrets, and names after
a title.  Such a name is also replaced where it stands alone in the same text.
A surrogate is derived from the entity and a secret key:

* an entity gets the same surrogate everywhere, also when it is written with
  other separators (phone and card numbers) or in another case (e-mail);
* the layout stays: digits become digits, letters letters of the same case, and
  a card number keeps its valid check digit;
* a name keeps its title and gets a name of the same script, with an ending
  for the gender that the title says;
* no two entities share a surrogate, and no surrogate is an entity that occurs
  in the texts.  This is checked over all texts, and entities that fail are
  drawn again.

The whole plan is made of SQL functions.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

#: Titles of address that announce a name.
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|г-н|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|Госпожа"
OTHER_TITLES = "Dr|Prof"

_LONG_PHONE = r"\+\d{8,15}(?!\w)"
_NAME = r"\p{Lu}[\p{L}'-]{1,40}"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,256}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "card": r"(?<!\w)(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{3,4}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\w)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "security": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)|" + _LONG_PHONE,
    "secret": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,}+)(?!\w)",
    "name": rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? {_NAME}(?: {_NAME})?",
}


def _any_entity() -> str:
    """One pattern for all kinds, which gives up at most characters of a text after a look at one or two of them.

    Only long phone numbers and names may follow a letter or digit.  Where two
    kinds can start alike, the earlier one in ``PATTERNS`` comes first.
    """
    choice = lambda *kinds: "|".join(f"(?:{PATTERNS[k]})" for k in kinds)
    numbers = rf"(?=[\d(+])(?:{choice('ip', 'card', 'security', 'phone')})"
    initials = "".join(sorted({title[0] for title in f"{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}".split("|")}))
    return rf"(?<!\w)(?:{choice('email')}|{numbers}|{choice('account', 'secret')})|{_LONG_PHONE}|(?=[{initials}])(?:{choice('name')})"


ANY = _any_entity()
#: An entity, or a single word that may be part of a name found elsewhere in the text.
ANY_OR_NAME = rf"{ANY}|(?<!\p{{L}}){_NAME}"
#: So many draws fail only if most surrogates of a kind are in use.
MOST_DRAWS = 60

#: Syllables of invented names, and their endings: given names by gender, then family names by gender.
SYLLABLES = {
    "latin": (["ba", "de", "li", "mo", "ru", "sa", "te", "vi", "no", "ka"], {"gf": "na", "gm": "ro", "ff": "mann", "fm": "mann"}),
    "cyrillic": (["ба", "де", "ли", "мо", "ру", "са", "те", "ви", "но", "ка"], {"gf": "на", "gm": "р", "ff": "нова", "fm": "нов"}),
}


def _draw(seed: Column, place: Column | int, n: int) -> Column:
    """A number below n for a place in a surrogate."""
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(n)).cast("int")


def _letter(seed: Column, place: Column, letters: str) -> Column:
    return F.substring(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1))


def _chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _scrambled(text: Column, seed: Column, keep: int = 0) -> Column:
    """The text with new letters and digits after the first ``keep``; hexadecimal stays hexadecimal."""

    def one(c: Column, i: Column) -> Column:
        fresh = (
            F.when(c.rlike("[0-9]"), _draw(seed, i, 10).cast("string"))
            .when(c.rlike("[a-f]"), _letter(seed, i, "abcdef"))
            .when(c.rlike("[g-z]"), _letter(seed, i, "ghijklmnopqrstuvwxyz"))
            .when(c.rlike("[A-Z]"), _letter(seed, i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        )
        return F.when(i < keep, c).otherwise(F.coalesce(fresh, c))

    return F.array_join(F.transform(_chars(text), one), "")


def _with_check_digit(digits: Column) -> Column:
    """Card digits with the last one replaced so that the Luhn sum is right."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    doubled = F.transform(
        _chars(F.reverse(body)),
        lambda c, i: F.when(i % 2 == 0, F.when(c.cast("int") > 4, c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2)).otherwise(c.cast("int")),
    )
    total = F.aggregate(doubled, F.lit(0), lambda s, x: s + x)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _kind(entity: Column) -> Column:
    tests = [F.when(entity.rlike(f"^(?:{p})$"), kind) for kind, p in PATTERNS.items()]
    return F.coalesce(*tests, F.lit("secret"))


def _value(kind: Column, entity: Column) -> Column:
    """What tells entities apart, however they are written."""
    return F.when(kind.isin("phone", "card", "security"), F.regexp_replace(entity, "[^0-9]", "")).when(kind == "account", F.replace(entity, F.lit(" "))).when(kind == "email", F.lower(entity)).otherwise(entity)


def _parts(entity: Column, kind: Column) -> Column:
    """The entities in a match as (kind, value): one, or each word of a name with its role and gender."""
    words = F.split(entity, " ")
    gender = F.when(entity.rlike(f"^(?:{FEMALE_TITLES})\\b"), "f").otherwise("m")
    named = F.transform(
        F.slice(words, F.lit(2), F.size(words) - 1),
        lambda w, i: F.struct(F.concat(F.when(i == F.size(words) - 2, "f").otherwise("g"), gender).alias("kind"), w.alias("value")),
    )
    return F.when(kind == "name", named).otherwise(F.array(F.struct(kind.alias("kind"), _value(kind, entity).alias("value"))))


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a value, for the given number of failed draws before."""
    # Family names are drawn alike for both genders, which differ in the ending only.
    role = F.when(kind.isin("ff", "fm"), "family").otherwise(kind)
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), role, value, attempt.cast("string")), 256)
    # Addresses share their new domain if they shared the old one, but for those whose first draw failed.
    domain = F.sha2(F.concat_ws("\x1f", F.lit(key), F.substring_index(value, "@", -1), F.when(attempt > 0, attempt.cast("string"))), 256)
    email = F.concat(
        _scrambled(F.substring_index(value, "@", 1), seed), F.lit("@mail"), F.substring(domain, 1, 10), F.lit(".example."), F.substring_index(value, ".", -1)
    )
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (_draw(seed, i, 254) + 1).cast("string")), ".")

    def name(script: str) -> Column:
        syllables, endings = SYLLABLES[script]
        drawn = F.transform(
            F.sequence(F.lit(1), attempt + 4), lambda i: F.element_at(F.array(*map(F.lit, syllables)), _draw(seed, i, len(syllables)) + 1)
        )
        ending = reduce(lambda c, k: c.when(kind == k, endings[k]), endings, F.when(F.lit(False), ""))
        return F.concat(F.initcap(F.array_join(drawn, "")), ending)

    return (
        F.when(kind == "email", email)
        .when(kind == "ip", octets)
        .when(kind == "card", _with_check_digit(_scrambled(value, seed, 1)))
        .when(kind.isin("phone", "security"), _scrambled(value, seed, 1))
        .when(kind == "account", _scrambled(value, seed, 2))
        .when(value.startswith("AKIA"), _scrambled(value, seed, 4))
        .when(kind == "secret", _scrambled(value, seed))
        .when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
        .otherwise(name("latin"))
    )


def _drawn(parts: DataFrame, key: str, scratch: ScratchTables) -> DataFrame:
    """A surrogate ``new`` for each entity (kind, value) that is neither another's nor an entity itself."""
    own = F.when(F.col("kind").isin("ff", "fm"), "family").otherwise(F.col("kind"))
    entities = parts.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    for _ in range(MOST_DRAWS):
        drawn = scratch.save(entities.withColumn("new", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)))
        taken = scratch.save(drawn.groupBy("new").agg(F.min(F.struct("attempt", own.alias("role"), "value")).alias("owner")))
        real = drawn.select(F.col("value").alias("new"), F.lit(True).alias("real")).distinct()
        clash = (F.col("owner.value") != F.col("value")) | (F.col("owner.role") != own) | F.col("real").isNotNull()
        judged = scratch.save(drawn.join(taken, "new").join(real, "new", "left").withColumn("clash", clash).drop("owner", "real"))
        if judged.filter("clash").isEmpty():
            return judged.select("kind", "value", "new")
        entities = judged.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
    kinds = [r[0] for r in judged.filter("clash").select("kind").distinct().collect()]
    raise ValueError(f"there are more entities than distinct surrogates of the kinds {kinds}")


def _written(entity: Column, kind: Column, new: Column) -> Column:
    """The surrogates ``new`` of an entity's parts, in the layout of the entity."""
    is_kept = lambda c: ~c.rlike("[0-9A-Z]")  # separators
    place = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9A-Z]", ""))
    laid_out = F.transform(_chars(entity), lambda c, i: F.when(is_kept(c), c).otherwise(F.substring(new[0], place(i), F.lit(1))))
    name = F.concat_ws(" ", F.substring_index(entity, " ", 1), F.array_join(new, " "))
    return F.when(kind == "name", name).when(kind.isin("phone", "card", "security", "account"), F.array_join(laid_out, "")).otherwise(new[0])


def replace_entities(docs: DataFrame, key: str, scratch: ScratchTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and a new last column ``n_replaced``.

    Null texts stay null and texts without entities stay as they are, both with
    ``n_replaced`` 0.  Rows that are repeated or share an id get the same
    surrogates.  Other columns are kept, whatever their names.
    """
    text = docs[text_col]
    found = docs.select(docs[id_col].alias("id"), F.explode(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("entity"))
    mentions = scratch.save(found.distinct())
    entities = scratch.save(mentions.select("entity").distinct().withColumn("form", _kind(F.col("entity"))))
    parts = scratch.save(entities.select("entity", "form", F.posexplode(_parts(F.col("entity"), F.col("form")))).select("entity", "form", "pos", "col.*"))
    drawn = scratch.save(parts.join(_drawn(parts, key, scratch), ["kind", "value"]))
    whole = drawn.groupBy("entity", "form").agg(F.sort_array(F.collect_list(F.struct("pos", "new"))).alias("new"))
    whole = whole.select("entity", F.col("entity").alias("said"), _written(F.col("entity"), F.col("form"), F.col("new.new")).alias("surrogate"))
    # The words of a name are replaced on their own too, in the texts that have the name.
    words = drawn.where("form = 'name'").select("entity", F.col("value").alias("said"), F.col("new").alias("surrogate"))
    surrogates = scratch.save(whole.union(words))
    # A document has few entities, so its own lookup is small.
    said = mentions.join(surrogates, "entity").groupBy("id", "said").agg(F.min("surrogate").alias("surrogate"))
    lookups = said.groupBy(F.col("id").alias("lookup_id")).agg(F.map_from_entries(F.collect_list(F.struct("said", "surrogate"))).alias("new"))
    lookups = scratch.save(lookups)
    scratch.keep(lookups)

    # Only texts with an entity meet the lookups; the others, mostly the larger part, are not shuffled.
    has_entity = F.coalesce(text.rlike(ANY), F.lit(False))
    # The text between the entities, and the entities: one more of the former.
    between, inside = F.split(text, ANY_OR_NAME, -1), F.regexp_extract_all(text, F.lit(ANY_OR_NAME), F.lit(0))
    joined = F.zip_with(between, inside, lambda t, e: F.concat(t, F.coalesce(F.element_at(lookups["new"], e), e, F.lit(""))))
    columns = [F.array_join(joined, "").alias(c) if c == text_col else docs[c] for c in docs.columns]
    n_replaced = F.size(F.filter(inside, lambda e: F.map_contains_key(lookups["new"], e))).alias("n_replaced")
    changed = docs.where(has_entity).join(lookups.hint("merge"), docs[id_col].eqNullSafe(lookups["lookup_id"]), "left").select(*columns, n_replaced)
    return docs.where(~has_entity).withColumn("n_replaced", F.lit(0)).union(changed)


def secret_key(spark: SparkSession) -> str:
    """The key for surrogates: the setting ``spark.patchpulse.surrogate.key``.

    Without it a fixed one is used, with a warning: whoever knows the key can
    test guesses of what a surrogate stands for.
    """
    key = spark.conf.get("spark.patchpulse.surrogate.key", None)
    if key is None:
        warnings.warn("spark.patchpulse.surrogate.key is not set; surrogates are drawn with a public key", stacklevel=2)
    return key or "patchpulse"


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with invented entities in place of personal data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_entities(docs, secret_key(spark), ScratchTables(spark, "pii"))

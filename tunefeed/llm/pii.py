"""Private data replaced by surrogates.

E-mail addresses, phone numbers, internet addresses, payment card, bank account
and social security numbers, credentials and titled names are found by pattern,
numbers with check digits only where these are right. Each entity gets a surrogate
drawn from a keyed hash of its normal form, so it gets the same one in every
document and every spelling, and nobody without the key can undo or repeat it.
Surrogates keep the kind and format: letter for letter and digit for digit in
the same case, valid address parts and check digits, the country of phone and
account numbers, names of the same gender and script.

Names are found after a form of address only.

Before any text is rewritten, the corpus's distinct entities are checked: where
two would share a surrogate, or one would get what another entity really is,
they are drawn again until all differ. All of it is SQL expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefeed.llm.common import stored

# Forms of address, which tell the gender of the name that follows.
TITLES = {
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"),
}

# Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Marco", "Noel", "Oscar", "Paul", "Simon", "Victor"),
    ("latin", "female"): ("Alma", "Bella", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Ines", "Julia", "Laura", "Marta", "Nora", "Olivia", "Rosa", "Vera"),
    ("cyrillic", "male"): ("Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Олег", "Павел", "Роман", "Семён", "Тимур", "Юрий"),
    ("cyrillic", "female"): ("Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Инна", "Кира", "Лидия", "Мария", "Нина", "Ольга", "Раиса", "Софья", "Юлия"),
}

# One syllable per hexadecimal digit, from which family names are made.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "li", "du"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе", "ли", "ду"),
}

NAME = r"(?:%s)\b\.?[ ]\p{Lu}\p{Ll}+(?:[ ]\p{Lu}\p{Ll}+){0,2}" % "|".join(t for titles in TITLES.values() for t in titles)
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = r"(?<![\d\p{L}])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
# Without a country code: (407) 555-7710, 407-555-7710, 030 1234567.
LOCAL_PHONE = (
    r"(?<![\d\p{L}+.-])(?:\(0?\d{2,4}\)[ ]?\d{3,4}(?:[ -]?\d{2,4}){1,2}|\d{3}([.-])\d{3}\1\d{4}|0\d{2,4}[ /-]\d{3,4}[ ]?\d{3,5})(?![\d-]|\.\d)"
)
CARD = r"(?<![\d.+-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])"
ACCOUNT = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![\p{L}\d])"
SOCIAL_SECURITY = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
IPV6 = (
    r"(?<![\p{L}\d:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})(?![\p{L}\d:])"
)
# What names a credential, then the secret: in quotes, or a word with a digit.
SECRET_NAME = r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)[ ]?[=:][ ]?)"
CREDENTIAL = SECRET_NAME + r"(?:[\"'][^\"'\s]{8,}[\"']|(?=[^\s\"',;]*\d)[^\s\"',;<>]{7,}[\p{L}\d])"
PRIVATE = "|".join((EMAIL, CREDENTIAL, IPV4, IPV6, PHONE, ACCOUNT, CARD, SOCIAL_SECURITY, LOCAL_PHONE, r"\b" + NAME))

# Country calling codes are prefix-free: one digit, one of these pairs, or three digits.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# What every private string holds; texts without it need no closer look.
HINT = r"\d|@|::|%s|\b(?:%s)\b" % (SECRET_NAME, "|".join(t for titles in TITLES.values() for t in titles))

# After so many attempts, numbers become a digit longer with each, so that they never run out.
SAME_LENGTH_ATTEMPTS = 8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number; a valid one is a multiple of ten."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def account_rest(account: Column) -> Column:
    """An account number modulo 97, its first four places read last; a valid one gives 1."""
    places = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    values = F.transform(F.split(places, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)


def entity_kind(value: Column) -> Column:
    """The kind of a string that matched ``PRIVATE``; null if it only looks private."""
    return (
        F.when(value.rlike(f"^{SECRET_NAME}"), "credential")
        .when(value.contains("@"), "email")
        .when(value.rlike(f"^{NAME}"), "name")
        .when(value.startswith("+"), "phone")
        .when(value.contains(":"), "hex address")
        .when(value.rlike(f"^(?:{IPV4})$"), "address")
        .when(value.rlike(r"^\p{L}{2}\d"), F.when(account_rest(F.replace(value, F.lit(" "))) == 1, "account"))
        .when(value.rlike(f"^(?:{SOCIAL_SECURITY})$"), "social security")
        .when(value.rlike(f"^(?:{LOCAL_PHONE})$"), "local phone")
        .when(luhn_sum(_digits(value)) % 10 == 0, "card")
    )


NUMBERS = ("phone", "local phone", "card", "social security")


def _secret(value: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(value, f"^{SECRET_NAME}", ""), r"[\"']", "")


def normal_form(value: Column, kind: Column) -> Column:
    """What different spellings of one entity have in common."""
    return (
        F.when(kind.isin(*NUMBERS), _digits(value))
        .when(kind == "name", value)
        .when(kind == "account", F.replace(value, F.lit(" ")))
        .when(kind == "credential", _secret(value))
        .otherwise(F.lower(value))
    )


def _poured(places: Column, value: Column, kept: str) -> Column:
    """``places``, one by one, in the positions where ``value`` has characters of the class ``kept``."""

    def put(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), f"[^{kept}]", ""))
        return F.when(c.rlike(f"[{kept}]"), F.substr(places, before + 1, F.lit(1))).otherwise(c)

    poured = F.array_join(F.transform(F.split(value, ""), put), "")
    return F.concat(poured, F.substr(places, F.length(F.regexp_replace(value, f"[^{kept}]", "")) + 1))


def _number(digits: Column, kind: Column, draw: Column, attempt: Column) -> Column:
    """New digits for a number, with the same country or a right check digit."""
    more = F.greatest(attempt - SAME_LENGTH_ATTEMPTS, F.lit(0))
    size = F.length(digits) + F.when(kind == "card", 0).otherwise(more)
    drawn = F.substr(F.translate(draw, "abcdef", "012345"), F.lit(1), size)
    body = F.concat(F.substr(drawn, F.lit(1), size - 1), F.lit("0"))
    check = ((10 - luhn_sum(body) % 10) % 10).cast("string")
    country = F.regexp_extract(digits, CALLING_CODE, 0)
    area = F.concat(F.element_at(F.array(*[F.lit(str(n)) for n in (1, 2, 3, 4, 5, 7, 8)]), F.substr(drawn, F.lit(1), F.lit(1)).cast("int") % 7 + 1), F.lit("1"))
    return (
        F.when(kind == "card", F.concat(F.substr(body, F.lit(1), size - 1), check))
        .when(kind == "phone", F.concat(country, F.substr(drawn, F.length(country) + 1)))
        .when(kind == "social security", F.concat(area, F.substr(drawn, F.lit(3), F.lit(1)), F.lit("1"), F.substr(drawn, F.lit(5))))
        .otherwise(F.concat(F.regexp_extract(digits, "^0?", 0), F.substr(drawn, F.length(F.regexp_extract(digits, "^0?", 0)) + 1)))
    )


def _account(account: Column, draw: Column) -> Column:
    """An account number of the same country and format with right check digits."""
    shaped = _reshaped(account, F.lit("account"), draw)
    country = F.substr(account, F.lit(1), F.lit(2))
    rest = account_rest(F.concat(country, F.lit("00"), F.substr(shaped, F.lit(5))))
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), F.substr(shaped, F.lit(5)))


def _reshaped(value: Column, kind: Column, draw: Column) -> Column:
    """``value`` with letters and digits replaced by drawn ones, place by place.

    Credentials get hexadecimal letters, all others the whole alphabet.
    """
    digits = F.translate(draw, "abcdef", "012345")
    letters = F.translate(draw, "0123456789", "abcdefabcd")

    def put(c: Column, i: Column) -> Column:
        at = i % 64 + 1
        byte = F.conv(F.substr(draw, 2 * i % 63 + 1, F.lit(2)), 16, 10).cast("int")
        letter = F.when(kind.isin("credential", "hex address"), F.substr(letters, at, F.lit(1))).otherwise(
            F.substr(F.lit(string.ascii_lowercase), byte % 26 + 1, F.lit(1))
        )
        return (
            F.when(c.rlike(r"\d"), F.substr(digits, at, F.lit(1)))
            .when(c.rlike(r"\p{Lu}"), F.upper(letter))
            .when(c.rlike(r"\p{L}"), letter)
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), put), "")


def _name(value: Column, draw: Column, attempt: Column) -> Column:
    def pick(options: tuple[str, ...], nibble: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), F.conv(nibble, 16, 10).cast("int") + 1)

    def of_script(script: str) -> Column:
        first = F.substring(draw, 1, 1)
        given = F.when(
            value.rlike(r"^(?:%s)\b" % "|".join(TITLES["female"])), pick(GIVEN_NAMES[script, "female"], first)
        ).otherwise(pick(GIVEN_NAMES[script, "male"], first))
        # Each new attempt makes the family name a syllable longer, so that names never run out.
        syllables = F.transform(
            F.split(F.substr(draw, F.lit(2), F.least(attempt + 5, F.lit(60))), ""), lambda n: pick(SYLLABLES[script], n)
        )
        family = F.initcap(F.array_join(syllables, ""))
        title = F.regexp_extract(value, r"^\p{L}+\.?[ ]", 0)
        return F.when(value.rlike(r"[ ].*[ ]"), F.concat(title, given, F.lit(" "), family)).otherwise(F.concat(title, family))

    return F.when(value.rlike(r"\p{IsCyrillic}$"), of_script("cyrillic")).otherwise(of_script("latin"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement of ``value`` at the given attempt."""

    def of_entity(e: Column) -> Column:
        draw = F.sha2(F.concat_ws("\0", F.lit(key), e["kind"], e["normal"], e["attempt"].cast("string")), 256)
        return _let(draw, lambda d: _drawn(e["value"], e["kind"], e["normal"], d, e["attempt"]))

    def with_normal_form(e: Column) -> Column:
        return _let(F.struct(e["value"], e["kind"], e["attempt"], normal_form(e["value"], e["kind"]).alias("normal")), of_entity)

    return _let(F.struct(value.alias("value"), kind.alias("kind"), attempt.alias("attempt")), with_normal_form)


def _drawn(value: Column, kind: Column, normal: Column, draw: Column, attempt: Column) -> Column:
    shaped = _reshaped(value, kind, draw)
    # Each new attempt makes the local part a letter longer, so that addresses never run out.
    longer = F.translate(F.right(draw, attempt), string.digits, "ghijklmnop")
    longer = F.when(value == F.upper(value), F.upper(longer)).otherwise(longer)
    octets = [(F.conv(F.substring(draw, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)]
    opening = F.regexp_extract(value, f"^{SECRET_NAME}[\"']?", 0)
    closing = F.regexp_extract(value, "[\"']?$", 0)
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    return (
        F.when(kind == "address", F.concat_ws(".", *octets))
        .when(kind.isin(*NUMBERS), _poured(_number(normal, kind, draw, attempt), value, r"\d"))
        .when(kind == "account", _poured(_account(normal, draw), value, "A-Z0-9"))
        .when(kind == "hex address", shaped)
        .when(kind == "credential", F.concat(opening, _reshaped(normal, kind, draw), closing))
        .when(kind == "email", F.concat(longer, F.substr(shaped, F.lit(1), F.length(shaped) - F.length(ending)), ending))
        .when(kind == "name", _name(value, draw, attempt))
    )


def _matches(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)))


def redrawn_entities(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    """(kind, entity, attempt) of the entities whose first surrogate is taken.

    Copies collapse before the shuffle, so a string that occurs everywhere is
    one row per task.
    """
    found = docs.select(F.explode(_matches(F.col(text_col))).alias("value")).withColumn("kind", entity_kind(F.col("value")))
    entities = stored(
        found.where(F.col("kind").isNotNull())
        .groupBy("kind", normal_form(F.col("value"), F.col("kind")).alias("entity"))
        .agg(F.min("value").alias("value")),
        "entities",
    )
    attempt, settled = 0, []
    open_ones = entities
    while True:
        new = surrogate(F.col("value"), F.col("kind"), key, F.lit(attempt))
        drawn = open_ones.select("*", _let(new, lambda value: normal_form(value, F.col("kind"))).alias("drawn"))
        taken = reduce(DataFrame.unionByName, settled, entities.select("kind", F.col("entity").alias("drawn")))
        first = drawn.groupBy("kind", "drawn").agg(F.min("entity").alias("entity")).join(taken, ["kind", "drawn"], "left_anti")
        winners = stored(first, "surrogates")
        rest = open_ones.join(winners, ["kind", "entity"], "left_anti")
        settled.append(winners.select("kind", "drawn"))
        open_ones = stored(rest, "entities")
        if attempt:
            redrawn = redrawn.unionByName(winners.select("kind", "entity", F.lit(attempt).alias("attempt")))
        else:
            redrawn = winners.select("kind", "entity", F.lit(0).alias("attempt")).limit(0)
        if open_ones.isEmpty():
            return redrawn
        attempt += 1


def replace_private_data(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_replaced"
) -> DataFrame:
    """``docs`` with the private data in ``text_col`` replaced and counted in ``count_col``.

    Everything outside the replaced strings stays as it is. A null text stays
    null with 0 replacements. Keep ``key`` secret and the same for all parts
    of a corpus, or their surrogates will not agree.
    """
    redrawn = redrawn_entities(docs, text_col, key)
    text, attempts = F.col(text_col), F.lit(None).cast("map<string,int>")
    marked = docs
    if not redrawn.isEmpty():
        mentions = (
            docs.select(F.col(id_col).alias("__id"), F.explode(F.array_distinct(_matches(text))).alias("value"))
            .withColumn("kind", entity_kind(F.col("value")))
            .withColumn("entity", normal_form(F.col("value"), F.col("kind")))
            .join(redrawn, ["kind", "entity"])
        )
        by_doc = mentions.groupBy("__id").agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("__attempts"))
        marked = marked.join(by_doc, F.col(id_col) == F.col("__id"), "left").drop("__id")
        attempts = F.col("__attempts")

    def replaced(value: Column) -> Column:
        kind = entity_kind(value)
        attempt = F.coalesce(F.try_element_at(attempts, value), F.lit(0))
        return F.coalesce(surrogate(value, kind, key, attempt), value)

    marked = marked.withColumn("__found", _matches(text)).withColumn("__gaps", F.when(F.size("__found") > 0, F.split(text, PRIVATE, -1)))
    rewritten = F.array_join(
        F.zip_with("__gaps", F.transform("__found", replaced), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""
    )
    counted = F.size(F.filter("__found", lambda v: entity_kind(v).isNotNull()))
    return marked.select(
        *[
            F.when(F.size("__found") > 0, rewritten).otherwise(text).alias(c) if c == text_col else F.col(c)
            for c in docs.columns
            if c != count_col
        ],
        F.when(F.size("__found") > 0, counted).otherwise(0).alias(count_col),
    )

"""Personal data replaced by surrogates of the same kind and form.

Mail addresses, telephone and card numbers, network addresses, account
numbers and names after a form of address are found by pattern, and so are
other mentions of such a name in the same text. Each gets a
replacement drawn by a keyed hash of its normal form: letters stay letters of
the same script and case, digits stay digits, punctuation and length stay,
names keep gender and script, card numbers stay valid or invalid. The same
person or number gets the same surrogate in every text and notation.
Surrogates are checked against each other and against all originals; where two
would meet, all but one are drawn again, so different entities stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import checkpoint_dir

#: Forms of address, by the gender and script of the name that follows.
TITLES = {
    ("f", "latin"): ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"],
    ("m", "latin"): ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr"],
    ("f", "cyrillic"): ["г-жа", "госпожа"],
    ("m", "cyrillic"): ["г-н", "господин"],
    ("any", "latin"): ["Dr", "Prof", "Professor", "Professeur", "Profesor", "Profesora", "Doctor", "Doctora", "Doktor", "Docteur", "Mx"],
    ("any", "cyrillic"): ["д-р", "доктор", "профессор"],
}
GIVEN_NAMES = {
    ("f", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Marie", "Nora", "Sofia"],
    ("m", "latin"): ["Adam", "Daniel", "Felix", "Hugo", "Lukas", "Martin", "Paul", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Елена", "Мария", "Нина", "Ольга"],
    ("m", "cyrillic"): ["Антон", "Борис", "Иван", "Михаил", "Олег", "Павел"],
    ("any", "latin"): ["Alex", "Charlie", "Dominique", "Jo", "Kim", "Robin", "Sascha", "Toni"],
    ("any", "cyrillic"): ["Женя", "Саша", "Валя", "Слава"],
}
#: Surnames are strings of these.
SYLLABLES = {
    "latin": ["ba", "den", "fer", "gal", "hol", "kin", "lar", "mon", "ner", "ros", "sten", "ti", "val", "wen", "zel", "mar"],
    "cyrillic": ["ба", "вер", "гор", "дан", "зин", "кал", "лев", "мор", "нов", "пет", "ров", "сим", "тар", "чер", "шан", "яр"],
}
#: Surnames that are also common words or parts of other names.
ORDINARY = ["April", "August", "Bach", "Bell", "Berg", "Bush", "Church", "Day", "Field", "Fox", "Hall", "Hill", "House", "Jung", "Juni",
            "King", "Klein", "Lake", "Lang", "March", "Mark", "Markt", "May", "Mai", "Park", "Rose", "Stein", "Stone", "Street", "Sommer",
            "Summer", "Sunday", "Winter", "Wood", "Black", "Brown", "Green", "White", "Young", "Long", "Short", "Price", "Page", "Will"]
ALPHABETS = {"[a-z]": "abcdefghijklmnopqrstuvwxyz", "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             r"[\p{IsCyrillic}&&\p{Ll}]": "абвгдежзиклмнопрстуфхцчшэюя",
             r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
             r"\p{Ll}": "abcdefghijklmnopqrstuvwxyz", r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

_TITLE = {key: "(?:" + "|".join(words) + ")" for key, words in TITLES.items()}
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: Not the number of a version.
IP = r"(?<![\d.])(?<!\b[Vv]ersion )(?<!\bv)\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
#: Country codes, also with the zero that is dialled only inside the country.
COUNTRY = (r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})(?:[ .-]?\(0\))?")
#: In groups of 3, 3 and 4; after a country code; after a trunk zero, unless it is a date; without separators.
PHONE = (r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
         "|" + COUNTRY + r"(?:[ .()/-]{0,2}\d){6,12}"
         r"|(?!\d\d[./-]\d\d[./-]\d{4})\(?0[1-9](?:[ .()/-]{0,2}\d){7,9}"
         r"|[2-9]\d{2}[2-9]\d{6}|[6-9]\d{2} (?:\d{3} \d{3}|\d{2} \d{2} \d{2}))(?!\d)")
#: Without separators only what begins like a card, unlike a time in milliseconds.
CARD = r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|[2-6]\d{12,18})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Whole or in groups of four, the last of which has a digit, as a word that follows has not.
ACCOUNT = (r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}"
           r"|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<= [A-Z0-9]{0,3}\d[A-Z0-9]{0,3}))(?![A-Za-z0-9])")
ADDRESS = "(?:(?:" + "|".join(_TITLE.values()) + r")\.? )+"
NAME = r"(?<!\p{L})" + ADDRESS + r"\p{Lu}[\p{L}'-]++(?: \p{Lu}[\p{L}'-]++)?"
#: Tests of one character that most places fail come first.
_INITIAL = "(?=[" + "".join(sorted({w[0] for words in TITLES.values() for w in words})) + "])"
ENTITY = (r"(?<![\p{L}\p{N}+])(?:" + EMAIL + "|(?=[0-9(+])(?:" + "|".join([IP, CARD, PHONE, SOCIAL]) + ")|"
          + r"(?=[A-Z]{2}\d)" + ACCOUNT + "|" + _INITIAL + NAME + ")")
#: Quick to find, and in every text that holds an entity.
HINT = "[0-9@]|" + _INITIAL + "(?:" + "|".join(_TITLE.values()) + r")\.? \p{Lu}"


def entities(text: Column) -> Column:
    """All entities of a text in order; null and plain texts have none."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike("^" + IP + "$"), "ip")
            .when(value.rlike("^" + CARD + "$"), "card").when(value.rlike("^[A-Z]{2}[0-9]{2}"), "account")
            .when(value.rlike(r"^\p{L}"), "name").otherwise("phone"))


def normal_form(value: Column, of: Column) -> Column:
    """What all notations of one entity of the kind ``of`` share."""
    return (F.when(of == "name", F.lower(_bare_name(value)))
            .when(of == "phone", F.regexp_replace(value, r"^00(?=[1-9])|\(0\)|[^0-9]", ""))
            .when(of == "card", F.regexp_replace(value, "[^0-9]", ""))
            .when(of == "account", F.lower(F.replace(value, F.lit(" "), F.lit("")))).otherwise(F.lower(value)))


def _bare_name(value: Column) -> Column:
    return F.regexp_replace(value, "^" + ADDRESS, "")


def _pick(choices, seed: Column, *at) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in choices]),
                        (F.pmod(F.xxhash64(seed, *at), F.lit(len(choices))) + 1).cast("int"))


def _letter(c: Column, seed: Column, at: Column) -> Column:
    out = None
    for pattern, letters in ALPHABETS.items():
        drawn = F.substring(F.lit(letters), (F.pmod(F.xxhash64(seed, at), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
        out = F.when(c.rlike(pattern), drawn) if out is None else out.when(c.rlike(pattern), drawn)
    return out.otherwise(c)


def _redraw(value: Column, seed: Column, fixed: int = 0) -> Column:
    """Each letter and digit drawn anew. Digits are drawn by their place among
    the digits and letters by theirs without spaces, so all notations of a
    number agree; the first ``fixed`` digits stay."""
    def draw(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
        digit = F.pmod(F.xxhash64(seed, place), F.lit(10)).cast("string")
        return F.when(c.rlike("[0-9]"), F.when(place <= fixed, c).otherwise(digit)).otherwise(
            _letter(c, seed, F.length(F.replace(F.substring(value, F.lit(1), i + 1), F.lit(" "), F.lit(""))) - 1))
    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _check_sum(number: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    def weigh(d: Column, i: Column) -> Column:
        twice = d.cast("int") * (i % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, x: a + x) % 10


def _card(value: Column, seed: Column) -> Column:
    drawn = _redraw(value, seed, fixed=1)
    body = F.substring(drawn, F.lit(1), F.length(drawn) - 1)
    wanted = F.when(_check_sum(value) == 0, 0).otherwise(1 + F.pmod(F.xxhash64(seed), F.lit(9)))
    return F.concat(body, F.pmod(wanted - _check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def _name(value: Column, seed: Column, attempt: Column) -> Column:
    title, words = F.regexp_extract(value, "^" + ADDRESS, 0), F.split(_bare_name(value), " ")
    out = None
    for (gender, script), pattern in _TITLE.items():
        surname = F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), 3 + attempt), lambda i: _pick(SYLLABLES[script], seed, i)), ""))
        given = _pick(GIVEN_NAMES[gender, script], seed, F.lit("given"))
        name = F.concat(title, F.when(F.size(words) > 1, F.concat(given, F.lit(" "), surname)).otherwise(surname))
        test = value.rlike("^" + pattern + r"\.? ")
        out = F.when(test, name) if out is None else out.when(test, name)
    return out


def entity_seed(of: Column, norm: Column, secret: str, attempt: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(secret), of, norm, attempt.cast("string")), 256)


def surrogate(value: Column, of: Column, seed: Column, secret: str, attempt: Column) -> Column:
    """The replacement of one found entity of the kind ``of``. Names and mail
    addresses grow with each ``attempt``, so that free ones never run out."""
    host, ending = F.regexp_extract(value, r"@(.*)\.", 1), F.regexp_extract(value, r"\.[^.]*$", 0)
    host_seed = F.sha2(F.concat_ws(":", F.lit(secret), F.lower(host)), 256)
    more = F.substring(F.translate(seed, "0123456789", "ghijklmnop"), F.lit(1), attempt)
    email = F.concat(_redraw(F.substring_index(value, "@", 1), seed), more, F.lit("@"), _redraw(host, host_seed), ending)
    octets = [F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1 for i in range(4)]
    country = F.regexp_extract(value, "^" + COUNTRY, 0)
    phone = F.concat(country, _redraw(F.substring(value, F.length(country) + 1, F.length(value)), seed))
    account = F.concat(F.substring(value, 1, 2), _redraw(F.substring(value, F.lit(3), F.length(value)), seed))
    kinds = {"email": email, "ip": F.concat_ws(".", *octets), "card": _card(value, seed), "account": account,
             "name": _name(value, seed, attempt)}
    out = phone
    for name, drawn in kinds.items():
        out = F.when(of == name, drawn).otherwise(out)
    return out


def redrawn_entities(found: DataFrame, secret: str) -> DataFrame | None:
    """``(kind, norm, attempt)`` of the entities whose first surrogate met
    another entity or surrogate, or None. ``found`` has the column ``value``."""
    originals = (found.withColumn("kind", kind(F.col("value")))
                 .groupBy("kind", normal_form(F.col("value"), F.col("kind")).alias("norm"))
                 .agg(F.min("value").alias("value")).checkpoint())
    taken, pending, settled, attempt = originals.select("kind", "norm"), originals, None, 0
    while True:
        seeded = pending.withColumn("seed", entity_seed(F.col("kind"), F.col("norm"), secret, F.lit(attempt)))
        drawn = (seeded.withColumn("drawn", surrogate(F.col("value"), F.col("kind"), F.col("seed"), secret, F.lit(attempt)))
                 .withColumn("drawn", normal_form(F.col("drawn"), F.col("kind"))))
        first = drawn.groupBy("kind", "drawn").agg(F.min("norm").alias("owner"))
        free = first.join(taken.withColumnRenamed("norm", "drawn"), ["kind", "drawn"], "left_anti")
        won = free.select("kind", F.col("owner").alias("norm"), "drawn")
        pending = pending.join(won, ["kind", "norm"], "left_anti").checkpoint()
        if attempt:
            fixed = won.select("kind", "norm", F.lit(attempt).alias("attempt"))
            settled = (fixed if settled is None else settled.unionByName(fixed)).checkpoint()
        if pending.isEmpty():
            return settled
        taken = taken.unionByName(won.select("kind", F.col("drawn").alias("norm"))).checkpoint()
        attempt += 1


def _alias(e: Column, found: Column) -> Column:
    """The normal form of the first full name in ``found`` that ends with the single name ``e``."""
    full = F.filter(found, lambda o: (o["kind"] == "name") & o["norm"].endswith(F.concat(F.lit(" "), e["norm"])))
    return F.when((e["kind"] == "name") & ~e["norm"].contains(" "), F.get(full, F.lit(0))["norm"])


def _other_mentions(piece: Column, names: Column) -> Column:
    """``piece`` with every word of ``names`` (``word``, ``drawn``) replaced."""
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.transform(names, lambda n: n["word"]), "|"),
                       F.lit(r")(?![\p{L}\p{N}])"))
    drawn = F.transform(F.regexp_extract_all(piece, pattern, F.lit(0)),
                        lambda w: F.get(F.filter(names, lambda n: n["word"] == w), F.lit(0))["drawn"])
    return F.array_join(F.zip_with(F.split(piece, pattern, -1), drawn, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_personal_data(documents: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``documents`` with every found entity of ``text_col`` replaced.

    All other columns, and texts without personal data, stay as they are; null
    texts stay null. ``count_col``, if given, names a new column with the
    number of entities replaced (0 for a null text); mentions of a name without
    a form of address are replaced but not counted. The same ``secret`` gives
    the same surrogates for the same corpus; keep it from readers of the result.
    """
    checkpoint_dir(documents.sparkSession)
    found = documents.select(F.explode(entities(F.col(text_col))).alias("value"))
    redrawn = redrawn_entities(found, secret)
    spans = documents.withColumn("_found", entities(F.col(text_col)))
    attempt = lambda e: F.lit(0)
    if redrawn is not None:
        # the few texts with such an entity learn its attempt by id; ids may repeat or be null
        mine = (spans.select(F.col(id_col).alias("_id"), F.explode("_found").alias("value"))
                .withColumn("kind", kind(F.col("value")))
                .select("_id", "kind", normal_form(F.col("value"), F.col("kind")).alias("norm")).distinct()
                .join(redrawn, ["kind", "norm"])
                .groupBy("_id").agg(F.map_from_entries(F.collect_set(F.struct(
                    F.concat_ws(":", "kind", "norm"), "attempt"))).alias("_attempts")))
        spans = spans.join(mine, F.col(id_col).eqNullSafe(F.col("_id")), "left")
        attempt = lambda e: F.coalesce(F.col("_attempts")[F.concat_ws(":", e["kind"], e["norm"])], F.lit(0))
    between = F.split(F.col(text_col), ENTITY, -1)
    # one step at a time, so that no expression is repeated inside the next
    known = F.transform("_found", lambda x: F.struct(x.alias("value"), kind(x).alias("kind")))
    known = F.transform(known, lambda e: F.struct(e["value"], e["kind"], normal_form(e["value"], e["kind"]).alias("norm")))
    spans = spans.withColumn("_known", known)
    known = F.transform("_known", lambda e: F.struct(
        e["value"], e["kind"], F.coalesce(_alias(e, F.col("_known")), e["norm"]).alias("norm")))
    known = F.transform(known, lambda e: F.struct(e["value"], e["kind"], e["norm"], attempt(e).alias("attempt")))
    known = F.transform(known, lambda e: F.struct(
        e["value"], e["kind"], entity_seed(e["kind"], e["norm"], secret, e["attempt"]).alias("seed"), e["attempt"]))
    drawn = F.transform(known, lambda e: F.struct(
        e["value"], e["kind"], surrogate(e["value"], e["kind"], e["seed"], secret, e["attempt"]).alias("drawn")))
    spans = spans.withColumn("_drawn", drawn)
    words = lambda name: F.split(_bare_name(name), " ")
    names = F.flatten(F.transform(F.filter("_drawn", lambda e: e["kind"] == "name"), lambda e: F.zip_with(
        words(e["value"]), words(e["drawn"]), lambda w, d: F.struct(w.alias("word"), d.alias("drawn")))))
    spans = spans.withColumn("_names", F.filter(F.array_distinct(names), lambda n: ~n["word"].isin(ORDINARY)))
    between = F.when(F.size("_names") > 0, F.transform(between, lambda p: _other_mentions(p, F.col("_names")))).otherwise(between)
    joined = F.array_join(F.zip_with(between, "_drawn", lambda a, e: F.concat(a, F.coalesce(e["drawn"], F.lit("")))), "")
    text = F.when(F.size("_found") > 0, joined).otherwise(F.col(text_col)).alias(text_col)
    extra = [F.size("_found").cast("long").alias(count_col)] if count_col else []
    return spans.select(*[text if c == text_col else F.col(c) for c in documents.columns], *extra)

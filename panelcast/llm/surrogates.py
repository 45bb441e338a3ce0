"""Replacing personal data by keyed surrogates of the same type and format.

Entities are found by pattern.  Each becomes a made-up one: digits turn into
digits, letters into letters of the same script and case, separators stay.
The characters come from a keyed hash of the entity, so the same entity gets
the same surrogate everywhere, in any run with the same key.

A title gives a name away.  Its given names and its surname are entities of
their own, so ``Mr. John Smith`` and ``Mr. Smith`` get the same surname, and
every other mention of them in the same text is replaced too.  Titles, initials
and particles such as ``von`` stay.

Two entities never share a surrogate, and none is an entity that occurs: such
clashes are found over the whole collection, and the entities concerned take
their next hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import saved

MAX_ATTEMPTS = 50

# Titles announce a name and tell its gender.
FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|Госпожа"
MALE_TITLES = r"Mr\.?|Herr|Monsieur|Señor|Sr\.|Господин"
# Inner capitals, apostrophes and hyphens belong to a name; the ending of "Smith's" does not.
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’](?:\p{Lu}|\p{L}{3})|-\p{Lu})++"
BETWEEN_NAMES = r"(?: (?:\p{Lu}\.|von|van|vom|zu|zur|de|del|della|der|den|di|da|dos|du|la|le|el|al|bin|ter|ten))*+ "
TITLED_NAME = rf"(?<![\p{{L}}\d])(?:{FEMALE_TITLES}|{MALE_TITLES})(?:{BETWEEN_NAMES}{NAME_WORD}){{1,3}}"
# Endings that a mention may carry: plural, genitive and the Russian cases.
NAME_ENDING = r"(?=(?:s|а|у|е|ы|ой|ым|ом|ых|ов)?(?![\p{L}\p{M}]))"
FIRST_NAMES = {
    ("female", "latin"): ["Anna", "Clara", "Elena", "Emma", "Ida", "Julia", "Laura", "Lea", "Lina", "Maria", "Mia", "Nora", "Olga", "Paula", "Rosa", "Vera"],
    ("male", "latin"): ["Adam", "Anton", "Bruno", "David", "Emil", "Felix", "Hugo", "Jan", "Karl", "Leo", "Max", "Noah", "Oscar", "Paul", "Simon", "Victor"],
    ("female", "cyrillic"): ["Алла", "Анна", "Вера", "Дарья", "Елена", "Зоя", "Инна", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Раиса", "София", "Тамара", "Юлия"],
    ("male", "cyrillic"): ["Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор", "Иван", "Игорь", "Кирилл", "Лев", "Максим", "Олег", "Павел", "Роман", "Семён", "Фёдор"],
}
HEX_GROUP = "[0-9a-fA-F]{1,4}"
KEY_PREFIXES = r"gh[opsur]_|github_pat_|glpat-|sk-|[rs]k_(?:live|test)_|xox[a-z]-|AIza"
# A run is only tried from its start, so that long texts without an entity are read once.
ENTITY_PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"(?<![\p{L}\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\d]|\.\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[a-fA-F:]*\d)(?:(?:{HEX_GROUP}:){{7}}{HEX_GROUP}"
    rf"|(?:{HEX_GROUP}(?::{HEX_GROUP}){{0,6}})?::(?:{HEX_GROUP}(?::{HEX_GROUP}){{0,6}})?)(?![\p{{L}}\p{{N}}:])",
    "phone": r"(?<![\p{L}\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\p{L}\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<![\p{L}\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
    r"|(?<![\p{L}\d.,-])(?<!\d )(?:\d{3}\.\d{3}\.\d{4}|\d{3} \d{3} \d{4}"
    r"|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4}|0\d(?:[ .]\d{2}){4})(?![\p{L}\d]|[ .,-]\d)",
    "number": r"(?<![\p{L}\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{3}-\d{2}-\d{4})(?![\p{L}\d-])",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?=(?:[A-Z ]*\d){8})(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "secret": r"(?<![\p{L}\d])(?=[a-fA-F]*\d)[0-9a-fA-F]{32,128}(?![\p{L}\d])",
    "key": rf"(?<![\p{{L}}\d_-])(?:(?:AKIA|ASIA)[A-Z\d]{{16}}|eyJ[\w-]{{8,}}\.eyJ[\w-]{{8,}}\.[\w-]{{8,}}|(?:{KEY_PREFIXES})[\w-]{{16,}})(?![\p{{L}}\d])",
}
ANY_ENTITY = "|".join(ENTITY_PATTERNS[kind] for kind in ("email", "key", "secret", "iban", "number", "phone", "ip", "ipv6"))
# What a surrogate keeps: the country, the leading zero of a national number, the maker of a key.
KEPT_START = rf"^(?:\+\d{{1,3}}(?=\D)|0|AKIA|ASIA|eyJ|{KEY_PREFIXES}|[A-Z]{{2}}(?=\d{{2}}))"
IPV4 = r"^(?:\d{1,3}\.){3}\d{1,3}$"
HEX = "0123456789abcdef"
DIGITS = "0123456789012345"
LETTERS = {"latin": "abcdeghiklmnorst", "cyrillic": "абвгдеиклмнорсту"}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"],
    "cyrillic": ["ба", "ве", "ги", "до", "за", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "фе", "ши", "лу"],
}


def _pick(values: list[str], digit: Column) -> Column:
    """The entry of a list of 16 that a hexadecimal digit numbers."""
    return F.element_at(F.array(*map(F.lit, values)), F.instr(F.lit(HEX), digit).cast("int"))


def _at(text: Column, position: Column | int) -> Column:
    return F.substring(text, F.lit(position) if isinstance(position, int) else position, F.lit(1))


def _same_shape(entity: Column, stream: Column) -> Column:
    """Exchange every letter and digit for the next of the stream, keeping script, case and separators.

    Formatting does not count: the same digits get the same new digits.
    """
    step = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def extend(state: Column, char: Column) -> Column:
        source = _at(stream, state["used"] % 128 + 1)
        latin = F.translate(source, HEX, LETTERS["latin"])
        cyrillic = F.translate(source, HEX, LETTERS["cyrillic"])
        letter = F.when(char.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)
        new = (
            F.when(char.rlike(r"\p{N}"), F.translate(source, HEX, DIGITS))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
        )
        return F.struct(
            F.concat(state["text"], F.coalesce(new, char)).alias("text"),
            (state["used"] + new.isNotNull().cast("int")).alias("used"),
        )

    return F.aggregate(F.split(entity, ""), step, extend, lambda state: state["text"])


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The made-up counterpart of one entity.

    Mail addresses end in ``example.com`` and numbers keep their country code,
    so that no surrogate reaches a stranger's mailbox or changes country.  Keys
    keep the prefix that tells their maker.
    """
    digits = F.regexp_replace(entity, r"\D", "")
    plain = F.lower(F.when(entity.rlike(r"\p{L}") | entity.rlike(IPV4), entity).otherwise(digits))
    stream = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), plain), 512)
    # the one-element array binds the hash to a name, so that it is computed once
    return F.transform(F.array(stream), lambda bound: _from_stream(entity, bound, attempt))[0]


def _from_stream(entity: Column, stream: Column, attempt: Column) -> Column:
    mailbox = _same_shape(F.substring_index(entity, "@", 1), stream)
    host = F.translate(F.substring(stream, 100, 8), HEX, LETTERS["latin"])
    domain = F.concat(host, F.lit(".example.com"))
    octets = [
        (F.conv(F.substring(stream, 2 * i + 1, 2), 16, 10).cast("int") % (223 if i == 0 else 256) + int(i == 0)).cast("string")
        for i in range(4)
    ]
    kept = F.regexp_extract(entity, KEPT_START, 0)
    # the prefix set aside for examples, and 96 free bits
    ipv6 = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(stream, 4 * i + 1, 4) for i in range(6)])
    hexadecimal = F.substring(F.concat(stream, stream), F.lit(1), F.length(entity))
    kind = F.substring_index(entity, " ", 1)
    name = F.lit(None).cast("string")
    for script in ("latin", "cyrillic"):
        # each attempt adds a syllable or a given name, so there are more to choose from than names that still clash
        surname = F.initcap(
            F.array_join(F.transform(F.sequence(F.lit(2), attempt + 5), lambda i: _pick(SYLLABLES[script], _at(stream, i))), "")
        )
        female, male = (
            F.array_join(F.transform(F.sequence(F.lit(1), attempt + 1), lambda i: _pick(FIRST_NAMES[gender, script], _at(stream, i))), "-")
            for gender in ("female", "male")
        )
        named = F.when(kind == "family", surname).when(kind == "female", female).otherwise(male)
        name = F.when(entity.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"), named).otherwise(name)
    return (
        F.when(entity.contains("@"), F.concat(mailbox, F.lit("@"), F.when(F.upper(entity) == entity, F.upper(domain)).otherwise(domain)))
        .when(entity.rlike(IPV4), F.concat_ws(".", *octets))
        .when(entity.rlike(r"^[0-9a-fA-F]{32,}$"), F.when(F.upper(entity) == entity, F.upper(hexadecimal)).otherwise(hexadecimal))
        .when(kind.isin("family", "female", "male"), F.concat_ws(" ", kind, name))
        .when(entity.contains(":"), ipv6)
        .otherwise(F.concat(kept, _same_shape(F.substring(entity, F.length(kept) + 1, F.length(entity)), stream)))
    )


def name_entities(titled: Column) -> Column:
    """The words of a titled name, each after its kind: ``male John``, ``family Smith``."""
    parts = F.split(titled, " ")
    words = F.filter(F.slice(parts, F.lit(2), F.size(parts)), lambda word: word.rlike(f"^{NAME_WORD}$"))
    gender = F.when(parts[0].rlike(f"^(?:{FEMALE_TITLES})$"), "female").otherwise("male")
    return F.transform(
        words, lambda word, i: F.concat_ws(" ", F.when(i == F.size(words) - 1, "family").otherwise(gender), word)
    )


def entity_pattern(words: Column) -> Column:
    """The pattern of all entities of a text in which these words are names."""
    longest_first = F.array_join(F.reverse(F.array_sort(words)), "|")
    word = F.concat(F.lit("(?:"), longest_first, F.lit(f"){NAME_ENDING}"))
    mention = F.concat(F.lit(r"(?<![\p{L}\p{M}])"), word, F.lit(f"(?:{BETWEEN_NAMES}"), word, F.lit(")*"))
    return F.when(F.size(words) > 0, F.concat(F.lit(ANY_ENTITY + "|"), mention)).otherwise(F.lit(ANY_ENTITY))


def settle_clashes(entities: DataFrame, key: str) -> DataFrame:
    """``entity, attempt`` of the entities whose first surrogate is taken.

    Of several entities with one surrogate, the one with the lowest attempt
    and then the smallest keeps it; a surrogate that is itself an entity of
    the collection is given up.
    """
    settled = saved(
        entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))),
        "surrogates",
    )
    for _ in range(MAX_ATTEMPTS):
        keeper = settled.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "entity")).alias("first"), F.count("*").alias("n")
        )
        shared = settled.join(keeper.where("n > 1"), "surrogate").where("entity != first.entity").select("entity")
        real = settled.join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_semi").select("entity")
        again = saved(shared.union(real).distinct().withColumn("again", F.lit(1)), "surrogate-clashes")
        if again.isEmpty():
            return settled.where("attempt > 0").select("entity", "attempt")
        attempt = F.col("attempt") + F.coalesce("again", F.lit(0))
        settled = saved(
            settled.drop("surrogate").join(again, "entity", "left").select("entity", attempt.alias("attempt"))
            .withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))),
            "surrogates",
        )
    raise RuntimeError(f"surrogates still clash after {MAX_ATTEMPTS} attempts")


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in the text replaced, and ``n_entities``, how many were.

    Texts without entities stay as they are, NULL included (0 entities).  The
    other columns and the number of rows do not change; a column already named
    ``n_entities`` is replaced.  An empty table gives an empty result.
    """
    text = F.col(text_col)
    titled = F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0))
    names = F.when(text.rlike(f"{FEMALE_TITLES}|{MALE_TITLES}"), F.flatten(F.transform(titled, name_entities)))
    found = (
        docs.drop("n_entities")
        # sorted, so that a word that is a surname anywhere in the text counts as one
        .withColumn("_names", F.array_sort(F.array_distinct(F.coalesce(names, F.array().cast("array<string>")))))
        .withColumn("_words", F.transform("_names", lambda name: F.substring_index(name, " ", -1)))
        .withColumn("_pattern", entity_pattern(F.col("_words")))
        .withColumn(
            "_entities",
            F.when(text.rlike(r"[\d@]|eyJ|" + KEY_PREFIXES + "|AKIA|ASIA") | (F.size("_names") > 0), F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))),
        )
    )

    def is_name(entity: Column) -> Column:
        return F.array_contains("_words", F.substring_index(entity, " ", 1))

    distinct = F.array_distinct(F.concat("_names", F.filter("_entities", lambda e: ~is_name(e))))
    listed = found.where(F.size("_entities") > 0).select(F.explode(distinct).alias("entity"))
    clashes = saved(settle_clashes(saved(listed.distinct(), "entities"), key), "surrogate-attempts")
    if not clashes.isEmpty():
        # texts holding such an entity get its attempt by a key of their own
        held = found.where(F.size("_entities") > 0).select(
            F.sha2(text, 256).alias("_text_key"), F.explode(distinct).alias("entity")
        )
        per_text = held.distinct().join(clashes, "entity").groupBy("_text_key").agg(
            F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts")
        )
        found = found.withColumn("_text_key", F.sha2(text, 256)).join(
            saved(per_text, "surrogate-texts"), "_text_key", "left"
        )
    else:
        found = found.withColumn("_attempts", F.lit(None).cast("map<string,int>"))

    def made_up(entity: Column) -> Column:
        return surrogate(entity, key, F.coalesce(F.element_at("_attempts", entity), F.lit(0)))

    def renamed(word: Column) -> Column:
        return F.coalesce(F.get("_new_words", F.array_position("_words", word).cast("int") - 1), word)

    new_words = F.transform("_names", lambda name: F.substring_index(made_up(name), " ", -1))
    made = F.transform(
        "_entities",
        lambda e: F.when(is_name(e), F.array_join(F.transform(F.split(e, " "), renamed), " ")).otherwise(made_up(e)),
    )
    between = F.split(text, F.col("_pattern"), -1)
    rebuilt = F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("_made"), i), F.lit("")))), ""
    )
    replaced = found.withColumn("_new_words", new_words).withColumn("_made", made)
    has_any = F.coalesce(F.size("_entities"), F.lit(0)) > 0
    return replaced.select(
        *[F.when(has_any, rebuilt).otherwise(text).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_entities"],
        F.when(has_any, F.size("_entities")).otherwise(0).alias("n_entities"),
    )

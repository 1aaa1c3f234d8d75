"""Personal data replaced by made-up data of the same kind, as DataFrame operations only.

E-mail addresses, IP addresses of both kinds, bank account, card, phone and
social security numbers are found by pattern, and names by a title or a common
given name before them. Each distinct one gets a
surrogate drawn from a keyed hash, so it is the same in every document, and
nobody without the key can tell where it comes from. A surrogate keeps the kind
and the format: digits go where digits were, card and account numbers pass their checksums,
phone numbers keep their country code, and names keep title, gender and script.
A name's words are replaced one by one, so a person who is named in full and
later by surname only stays the same person. Words of a name that was found are
replaced wherever else they stand in the same document, with or without a title. Surrogates that two entities
share, or that are some entity's real value, are drawn anew until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.stored import stored
from pitchside.operators.dims import bounded_broadcast
from pitchside.sources.tables import read_table

_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.(?=[\p{L}\p{N}-]))++\p{L}{2,}"
_IP = r"(?<!\d|\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
#: Addresses in use begin with 2, 3, fc, fd or fe.
_IP6 = (r"(?<![\p{L}\d:.])(?i:[23][0-9a-f]|f[cde])[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{1,4}){7}"
        r"|(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\d:])")
#: International account numbers, in groups of four or in one piece.
_IBAN = (r"(?<![\p{L}\d])[A-Z]{2}\d{2} ?(?:[A-Z]{4}|\d{4})(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}"
         r"(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?(?![\p{L}\d])")
_CARD = r"(?<![\p{L}\d])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\d])"
_PHONE = (r"\+\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{2,4})){2,5}(?!\d)"
          r"|(?<![\p{L}\d(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\d])")
_SOCIAL = r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\p{L}\d-])"
#: Titles of men, of women and of both, in Latin and Cyrillic script.
TITLES = {
    "m": "Mr|Mister|Sir|Lord|Herr|Herrn|Monsieur|Señor|Signor|Don|Господин",
    "f": "Mrs|Ms|Miss|Madam|Lady|Dame|Frau|Madame|Mme|Mlle|Mademoiselle|Señora|Señorita|Sra|Srta|Signora|Doña|Госпожа",
    "n": "Mx|Dr|Doctor|Doktor|Docteur|Doctora|Prof|Professor|Professeur|Profesor|Profesora|Rev|Reverend|Capt|Captain|Доктор|Профессор",
}
#: Common given names, after which capitalised words are a name without any title.
KNOWN_GIVEN = {
    "m": "Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Carlos|Charles|Christopher|Daniel|David|Edward|Eric|François|Frank"
         "|George|Giovanni|Hans|Henry|James|Jeffrey|John|Jonathan|José|Joseph|Juan|Jürgen|Kenneth|Kevin|Klaus|Luis|Marco|Matthew"
         "|Michael|Miguel|Nicholas|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Stefan|Stephen|Steven|Thomas|Timothy"
         "|William|Wolfgang|Алексей|Владимир|Дмитрий|Иван|Михаил|Николай|Пётр|Сергей",
    "f": "Alice|Amanda|Angela|Anna|Anne|Barbara|Carmen|Catherine|Christine|Claire|Deborah|Elena|Elizabeth|Emily|Emma|Eva|Françoise"
         "|Hannah|Helen|Ingrid|Isabel|Jane|Jennifer|Jessica|Julia|Karen|Katharina|Laura|Linda|Lisa|Lucía|Margaret|Maria|María|Marie"
         "|Martha|Mary|Monika|Nancy|Nicole|Olivia|Patricia|Rachel|Rebecca|Ruth|Sandra|Sarah|Sofia|Sophie|Susan|Teresa|Ursula"
         "|Анна|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна",
}
#: What makes the words around it the name of a place, and words that begin such a name.
_PLACE = (r"(?:Airport|Avenue|Basilica|Cathedral|College|County|Hospital|Island|Museum|River|Road|Square|Stadium|Station|Street"
          r"|University|Valley)(?!\p{L})")
_OF_PLACE = r"(?<!(?:Notre|Saint|San|Santa|St|St\.|São)[ -])"
_TITLE = rf"(?:(?:{'|'.join(TITLES.values())})(?!\p{{L}})\.? (?=\p{{Lu}}))++"
#: A name's word, with parts joined by apostrophes or hyphens, and an initial, whose full stop has a name behind it.
#: A name has up to 30 words; capitalised words behind them are text.
_PART = r"\p{Lu}\p{L}*+(?:['’]\p{Lu}\p{L}++)*+"
_WORD = rf"{_PART}(?:-{_PART})*+"
_INITIAL = r"\p{Lu}\.(?=[ -]?\p{Lu})"
_INITIALS_BEFORE = rf"(?:{_INITIAL}[ -]?){{0,9}}+"
_TITLED = rf"(?!(?:Dame|Don|Lady|Lord) {_PLACE}){_TITLE}{_INITIALS_BEFORE}{_WORD}(?: {_INITIALS_BEFORE}{_WORD}){{0,29}}+"
_UNTITLED = (rf"(?=(?:{'|'.join(KNOWN_GIVEN.values())})(?!\p{{L}}))(?!{_WORD} {_PLACE}){_WORD}"
             rf"(?: {_INITIALS_BEFORE}{_WORD}){{1,29}}+")
_NAME = rf"(?<!\p{{L}})(?=\p{{Lu}}){_OF_PLACE}(?:{_TITLED}|{_UNTITLED})"
_MENTION = rf"(?<!\p{{L}}){_WORD}"
ENTITY = "|".join((_EMAIL, _IP, _IP6, _IBAN, _CARD, _PHONE, _SOCIAL, _NAME))

#: Given names for surrogates by gender and script.
GIVEN = {
    "m": ("Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar"),
    "f": ("Alma", "Clara", "Diana", "Emma", "Julia", "Laura", "Nora", "Vera"),
    "m cyrillic": ("Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"),
    "f cyrillic": ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    "n": ("Alex", "Charlie", "Jamie", "Kim", "Noa", "Robin", "Sam", "Toni"),
    "n cyrillic": ("Валя", "Женя", "Саша", "Слава", "Шура"),
}
#: What the sixteen hexadecimal digits become in the syllables of surrogate surnames.
_SYLLABLES = {"": "ba be do da fe ga ki la le ma mo ne ra ri so to",
              " cyrillic": "ба бе до да фе га ки ла ле ма мо не ра ри со то"}
_INITIALS = {"": "ABCDEFGHIJKLMNOPRSTUVWYZ", " cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЭЮЯ"}
#: Kinds whose values are one entity each, and those of them that are written in digits.
_WHOLE, _NUMBERS = ("email", "ip", "ip6", "iban", "card", "phone"), ("iban", "card", "phone")
#: Times that shared surrogates are drawn anew before the run gives up.
ROUNDS = 50


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def entity_kind(value: Column) -> Column:
    """email, ip, ip6, iban, card, phone (social security numbers too), or for names the gender and script."""
    titled = lambda gender: value.rlike(rf"^{_TITLE}") & value.rlike(rf"^(?:.* )?(?:{TITLES[gender]})(?!\p{{L}})\.? ")
    given = lambda gender: value.rlike(rf"^(?:{_TITLE})?(?:{KNOWN_GIVEN[gender]})(?!\p{{L}})")
    gender = (F.when(titled("m"), "m").when(titled("f"), "f").when(given("m"), "m").when(given("f"), "f").otherwise("n"))
    script = F.when(value.rlike(r"\p{IsCyrillic}\p{L}*$"), " cyrillic").otherwise("")
    return (F.when(value.contains("@"), "email").when(value.rlike(rf"^{_IP}$"), "ip")
            .when(value.rlike(rf"^{_IP6}$"), "ip6").when(value.rlike(rf"^{_IBAN}$"), "iban")
            .when(value.rlike(r"^\p{L}"), F.concat(gender, script))
            .when(~value.startswith("+") & (F.length(_digits(value)) >= 13), "card").otherwise("phone"))


def entities_in(value: Column, kind: Column) -> Column:
    """The entities that a found value names, as an array of kind and key.

    The key is what all spellings of an entity share; phone numbers keep a mark
    after their country code. Names give one entity for each word, the last
    being the surname, which has no gender. Initials are entities of their own kind.
    """
    code = F.regexp_extract(value, r"^\+(\d{1,3})", 1)
    key = (F.when(kind.isin("email", "ip6"), F.lower(value)).when(kind == "iban", F.replace(value, F.lit(" "), F.lit("")))
           .when(kind == "ip", value).when(kind == "card", _digits(value))
           .otherwise(F.when(code != "", F.concat(code, F.lit("+"), F.substring(
               _digits(value), F.length(code) + 1, F.lit(99)))).otherwise(_digits(value))))
    words = F.split(F.regexp_replace(value, rf"^{_TITLE}", ""), r" |(?<=\.)-?(?! )")
    by_word = F.transform(words, lambda word, i: F.struct(
        F.when(word.rlike(r"^\p{Lu}\.?$"), F.regexp_replace(kind, "^[mfn]", "initial"))
        .when(i < F.size(words) - 1, kind).otherwise(F.regexp_replace(kind, "^[mfn]", "surname")).alias("kind"),
        word.alias("key")))
    return F.when(kind.isin(*_WHOLE), F.array(F.struct(kind.alias("kind"), key.alias("key")))
                  ).otherwise(by_word)


def _with_checksum(body: Column) -> Column:
    """Digits followed by the one that makes them a valid card number."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(body, i, F.lit(1)).cast("int")
        return total + F.when((F.length(body) - i) % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), add)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _account(key: Column, numbers: Column) -> Column:
    """An account number of the same country and form as ``key``, with new digits and the check digits they need."""
    char = lambda of, i: F.substring(of, i, F.lit(1))
    body = F.array_join(F.transform(F.sequence(F.lit(5), F.length(key)), lambda i: F.when(
        char(key, i).rlike(r"\d"), char(numbers, i)).otherwise(char(key, i))), "")
    turned = F.concat(body, F.substring(key, 1, 2), F.lit("00"))
    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda total, i: F.when(
        char(turned, i).rlike(r"\d"), total * 10 + F.ascii(char(turned, i)) - 48).otherwise(  # letters count from 10 on
        total * 100 + F.ascii(char(turned, i)) - 55) % 97)
    return F.concat(F.substring(key, 1, 2), F.lpad((98 - rest % 97).cast("string"), 2, "0"), body)


def surrogate(kind: Column, key: Column, attempt: Column, secret: str) -> Column:
    """The surrogate of an entity, in the form of its key."""
    drawn = F.sha2(F.concat_ws("|", F.lit(secret), kind, key, attempt), 256)
    numbers = F.translate(drawn, "abcdef", "274961")
    number = lambda at: F.conv(F.substring(drawn, at, F.lit(2)), 16, 10).cast("int")
    letters = lambda at, n: F.translate(F.substring(drawn, at, n), "0123456789abcdef", "bcdfghjklmnprstv")
    kept = F.regexp_extract(key, r"^\d+\+", 0)
    names = F.lit(None).cast("string")
    for script, syllables in _SYLLABLES.items():
        listed = F.array(*map(F.lit, syllables.split()))
        # Longer from draw to draw, so that there are names enough for any number of entities.
        coined = F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.least(attempt / 4, F.lit(20)).cast("int") + 5),
                                                    lambda i: F.element_at(listed, number(2 * i + 1) % 16 + 1)), ""))
        names = F.when(kind == "surname" + script, coined).otherwise(names)
        others = F.replace(F.lit(_INITIALS[script]), F.substring(key, 1, 1), F.lit(""))
        names = F.when(kind == "initial" + script, F.concat(
            F.substring(others, number(F.lit(1)) % F.length(others) + 1, F.lit(1)), F.substring(key, 2, 1))).otherwise(names)
        for gender in TITLES:
            given = GIVEN[gender + script]
            plain = F.element_at(F.array(*map(F.lit, given)), number(F.lit(1)) % len(given) + 1)
            names = F.when(kind == gender + script, F.when(attempt == 0, plain).otherwise(
                F.concat_ws("-", plain, coined))).otherwise(names)
    return (F.when(kind == "email", F.concat(letters(1, 10), F.lit("@"), letters(11, 6), F.lit(".example.com")))
            .when(kind == "ip", F.concat_ws(".", number(F.lit(1)) % 223 + 1, *[number(F.lit(i)) for i in (3, 5, 7)]))
            .when(kind == "ip6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(drawn, i, 4) for i in range(1, 25, 4)]))
            .when(kind == "iban", _account(key, numbers))
            .when(kind == "card", _with_checksum(F.concat(
                F.substring(key, 1, 1), F.substring(numbers, F.lit(1), F.length(key) - 2))))
            .when(kind == "phone", F.concat(kept, F.substring(numbers, F.lit(1), F.length(key) - F.length(kept))))
            .otherwise(names))


def in_format_of(value: Column, kind: Column, new: Column) -> Column:
    """A surrogate written the way ``value`` was: its digits put where digits were, or after the same title."""
    digits = _digits(new)
    place = lambda i: F.length(_digits(F.substring(value, F.lit(1), i)))
    spelled = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        F.substring(value, i, F.lit(1)).rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(
        F.substring(value, i, F.lit(1)))), "")
    return (F.when(kind.isin(*_NUMBERS), spelled).when(kind.isin(*_WHOLE), new)
            .otherwise(F.concat(F.regexp_extract(value, rf"^{_TITLE}", 0), new)))


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """kind, key and new, a surrogate of its own, for each row of ``entities`` (kind, key), which are distinct."""
    drawn = entities.withColumn("attempt", F.lit(0))
    for _ in range(ROUNDS):
        drawn = stored(drawn.withColumn("new", surrogate(F.col("kind"), F.col("key"), F.col("attempt"), secret)), "surrogates")
        first = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "key")).alias("first"))
        real = drawn.select("kind", F.col("key").alias("new"), F.lit(True).alias("is_real"))
        checked = stored(drawn.join(first, ["kind", "new"]).join(real, ["kind", "new"], "left").withColumn(
            "again", (F.col("key") != F.col("first.key")) | F.coalesce("is_real", F.lit(False))), "surrogates")
        if checked.where("again").isEmpty():
            return drawn.drop("attempt")
        drawn = checked.select("kind", "key", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise ValueError(f"entities still share surrogates after {ROUNDS} draws")


def with_known_gender(named: DataFrame) -> DataFrame:
    """``named`` with given names after a title for both taken as those of a man or woman, if they are named so elsewhere."""
    known = named.where(F.col("kind").rlike("^[mf]( |$)")).groupBy("key").agg(F.min("kind").alias("known"))
    return named.join(known, "key", "left").withColumn("kind", F.when(
        F.col("kind").startswith("n"), F.coalesce("known", "kind")).otherwise(F.col("kind"))).drop("known")


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """doc_id, text with surrogates in it, and n_replaced, for each row of ``docs`` (doc_id, text).

    Whole texts are searched. Each word of a name that stands without a title
    counts by itself. Texts without personal data, null ones among
    them, stay as they are. Rows that repeat an id each give a row; other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    this_text = F.xxhash64("text")
    found = (docs.select("doc_id", this_text.alias("text_hash"),
                         F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("place", "value"))
             .distinct().checkpoint())
    named = (found.select("value").distinct().withColumn("value_kind", entity_kind(F.col("value")))
             .select("value", "value_kind", F.posexplode(entities_in(F.col("value"), F.col("value_kind"))).alias("nth", "entity"))
             .select("value", "value_kind", "nth", "entity.kind", "entity.key"))
    named = with_known_gender(named).checkpoint()
    entities, is_initial = named.select("kind", "key").distinct(), F.col("kind").startswith("initial")
    given = distinct_surrogates(entities.where(~is_initial), secret).unionByName(entities.where(is_initial).withColumn(
        "new", surrogate(F.col("kind"), F.col("key"), F.lit(0), secret)))
    spelled = (named.join(given, ["kind", "key"]).groupBy("value", "value_kind")
               .agg(F.array_sort(F.collect_list(F.struct("nth", "new", "kind", "key"))).alias("words"))
               .select("value", in_format_of(F.col("value"), F.col("value_kind"), F.array_join("words.new", " ")).alias("new"),
                       F.filter("words", lambda x: x.kind.rlike("^([mfn]|surname)( |$)")).alias("words")))
    filled = found.join(spelled, "value").checkpoint()
    # A word that is both a given name and a surname in a document counts as the surname.
    names = (filled.select("doc_id", "text_hash", F.explode("words").alias("word"))
             .groupBy("doc_id", "text_hash", "word.key").agg(F.max(F.struct("word.kind", "word.new")).alias("word"))
             .groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("key", "word.new"))).alias("names"))
             .select(F.col("doc_id").alias("named_id"), F.col("text_hash").alias("named_hash"), "names"))
    by_text = (filled.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("place", "new"))).alias("given"))
               .join(names, F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("text_hash") == F.col("named_hash")), "left")
               .select(F.col("doc_id").alias("found_id"), "text_hash", F.col("given.new").alias("given"), "names"))
    mentions = lambda part: F.regexp_extract_all(part, F.lit(_MENTION), F.lit(0))
    renamed = lambda part: F.when(F.col("names").isNull(), part).otherwise(F.array_join(F.zip_with(
        F.split(part, _MENTION, -1), mentions(part), lambda gap, word: F.concat(
            gap, F.coalesce(F.element_at("names", word), word, F.lit("")))), ""))
    between = F.split("text", ENTITY, -1)
    text = F.array_join(F.transform(between, lambda part, i: F.concat(
        renamed(part), F.coalesce(F.get("given", i), F.lit("")))), "")
    untitled = F.when(F.col("names").isNull(), 0).otherwise(F.aggregate(between, F.lit(0), lambda n, part: n + F.size(
        F.filter(mentions(part), lambda word: F.map_contains_key("names", word)))))
    return (docs.join(bounded_broadcast(by_text.checkpoint()),
                      F.col("doc_id").eqNullSafe(F.col("found_id")) & (this_text == F.col("text_hash")), "left")
            .select("doc_id", F.when(F.col("given").isNull(), F.col("text")).otherwise(text).alias("text"),
                    F.when(F.col("given").isNull(), 0).otherwise(F.size("given") + untitled).alias("n_replaced")))


def surrogates_job(spark: SparkSession, base_dir: str, secret: str = "pitchside") -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    return replace_personal_data(read_table(spark, base_dir, "documents"), secret)

"""Replace personal data in texts with keyed surrogates of the same type and format.

Detected values are e-mail addresses, telephone, card, account and identity
numbers, IP addresses, access keys and named persons. A surrogate is the image of
the value under a keyed permutation of all values of its format: letters stay
letters of the same script and case, digits stay digits, and card numbers keep a
right or wrong check digit. Known first names become first names of the same gender
and script; other names keep vowels, consonants and the last letter, which often
shows the gender. Titles stay.

Persons are found by a title, a greeting, a signature or an e-mail address beside
their name, and then wherever the same text names them.

A permutation never maps two values to one, so different persons stay different
and one person stays the same in every document, without a table of replacements
to share between tasks. ``without_conflicts`` checks that on the result.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import append

# Characters that stand in for each other, by script, case and sound.
NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
                "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
CODE_LETTERS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_DIGITS = ("0123456789abcdef",)

# Titles that announce a person's name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Sir", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Mlle", "Señor", "Señora", "Sr", "Sra", "Don", "Doña",
          "господин", "госпожа", "Κύριος", "Κυρία")
_PERSON = re.compile(r"\b(?:" + "|".join(TITLES) + r")\.? ((?:[^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+(?:[ -](?=[^\W\d_a-zà-ÿа-яα-ω]))?){1,3})")

_WORD = r"[^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+"
_NAME = rf"({_WORD}(?:[ -]{_WORD}){{0,2}})"
# Words before the name of the person a letter goes to, and before the name of its writer.
GREETINGS = ("Dear", "Hi", "Hello", "Hey", "Hallo", "Liebe", "Lieber", "Bonjour", "Cher", "Chère", "Hola", "Querido", "Querida", "Estimado", "Estimada",
             "Привет", "Здравствуйте", "Уважаемый", "Уважаемая", "Дорогой", "Дорогая", "Αγαπητέ", "Αγαπητή")
CLOSINGS = ("egards", "incerely", "ours truly", "est wishes", "heers", "hanks", "Grüßen", "Grüße", "Gruß", "ordialement", "ien à vous", "aludos", "n saludo", "tentamente",
            "уважением", "εκτίμηση")
_GREETED = re.compile(r"\b(?:" + "|".join(GREETINGS) + rf"),? {_NAME}(?=[ \t]*(?:[,!:\n]|\Z))")
_SIGNED = re.compile("(?:" + "|".join(CLOSINGS) + rf")(?:,[ \t]*|[,!.]?[ \t]*\n\s*){_NAME}(?=[ \t]*(?:\n|\Z))")
_BEFORE_ADDRESS = re.compile(rf"{_NAME},? ?[<(\[](?:mailto:)?\Z")
_AFTER_ADDRESS = re.compile(rf"[ ]?[(\[]{_NAME}[)\]]")
_CAPITALISED = re.compile(rf"\b{_WORD}")
#: Characters on each side of an e-mail address in which words of the address are taken for a name.
BESIDE = 60
# What greetings, signatures and addresses hold in place of a name.
NO_NAMES = frozenset("sir madam sirs customer customers client team all everyone everybody world friend friends colleague colleagues reader readers there info support sales "
                     "contact office admin service help mail email news press jobs web kunde kunden kollegen kolleginnen damen herren zusammen welt freunde tous toutes monde "
                     "client clients équipe amigos todos cliente clientes equipo mundo the and von der die das und les des los las друзья коллеги мир".split())

# First names by script and gender; each stands in one list only.
FIRST_NAMES = tuple(names.split() for names in (
    "Alice Amelia Anna Barbara Carla Carmen Caroline Charlotte Claire Clara Diana Elena Elizabeth Emily Emma Eva Fatima Hannah Helen Ingrid Irene Isabel Jane Jennifer "
    "Jessica Julia Karen Katharina Laura Linda Lisa Louise Lucia Maria Marie Martha Mary Monica Nancy Nicole Olivia Patricia Paula Petra Rachel Rosa Ruth Sabine Sandra "
    "Sarah Silvia Sofia Sophie Stephanie Susan Teresa Ursula Victoria",
    "Adam Alexander Andrew Antonio Benjamin Carlos Charles Christian Daniel David Diego Edward Eric Felix Fernando Frank George Hans Henry Hugo Jack Jacques James Javier "
    "John Jorge Joseph Juan Julien Karl Kevin Klaus Louis Lucas Luis Manuel Mark Martin Matthew Michael Miguel Nicolas Oliver Oscar Pablo Patrick Paul Pedro Peter Philip "
    "Pierre Richard Robert Samuel Stefan Steven Thomas Tom Walter William Wolfgang",
    "Алина Анастасия Анна Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила Мария Марина Надежда Наталья Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Константин Максим Михаил Николай Олег Павел Пётр Роман Сергей Юрий",
    "Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία Χριστίνα",
    "Αλέξανδρος Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παύλος Πέτρος"))
_FIRST_NAME = {name: (g, k) for g, names in enumerate(FIRST_NAMES) for k, name in enumerate(names)}

# A name in an address has at most 64 characters; without that bound, long text without blanks would take quadratic time.
_VALUES = re.compile("|".join((
    r"(?P<email>[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    r"(?P<access_key>(?<![A-Z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Z0-9]))",
    r"(?P<hex_key>(?<![0-9A-Za-z])(?=[a-f]*[0-9])[0-9a-f]{32,128}(?![0-9A-Za-z]))",
    r"(?P<account>(?<![A-Z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Z0-9]))",
    r"(?P<card>(?<!\d)(?:\d{4}([ -])\d{4}\7\d{4}\7\d{4}|\d{13,19})(?!\d))",
    r"(?P<phone>(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\d{3}[-.]\d{3}[-.]\d{4}(?!\d))",
    r"(?P<identity>(?<!\d)\d{3}-\d{2}-\d{4}(?!\d))")))
_MAY_HOLD = re.compile("[0-9@]")

ENTITY = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                       T.StructField("surrogate", T.StringType()), T.StructField("source", T.StringType())])


class Permutation:
    """A keyed permutation of 0 .. size - 1 that leaves no number in place (size over 1).

    A Feistel network on pairs that cover the range is walked until it lands
    inside the range; between it and its inverse lies a step to the next number.
    """

    ROUNDS = 6

    def __init__(self, key: bytes, size: int):
        self.key, self.size = key, size
        self.low = 1 << max(1, (size - 1).bit_length() // 2)
        self.high = -(-size // self.low)

    def _random(self, k: int, x: int) -> int:
        return int.from_bytes(blake2b(k.to_bytes(1, "big") + x.to_bytes(66, "big"), key=self.key, digest_size=64).digest(), "big")

    def _pass(self, x: int, back: bool) -> int:
        sign = -1 if back else 1
        while True:
            a, b = divmod(x, self.low)
            for k in reversed(range(self.ROUNDS)) if back else range(self.ROUNDS):
                if k % 2:
                    a = (a + sign * self._random(k, b)) % self.high
                else:
                    b = (b + sign * self._random(k, a)) % self.low
            x = a * self.low + b
            if x < self.size:
                return x

    def __call__(self, x: int) -> int:
        return x if self.size < 2 else self._pass((self._pass(x, True) + 1) % self.size, False)


def replace_symbols(text: str, alphabets: tuple[str, ...], key: bytes, fixed: int = 0) -> str:
    """Permute texts whose symbols lie in the same alphabets; other symbols and the last ``fixed`` ones stay."""
    home = [next((a for a in alphabets if c in a), "") for c in text]
    if fixed:
        home[-fixed:] = [""] * fixed
    number, size, form = 0, 1, []
    for c, a in zip(text, home, strict=True):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
        form.append(a[:1] or c)
    number = Permutation(blake2b("".join(form).encode(), key=key, digest_size=32).digest(), size)(number)
    out = list(text)
    for k in range(len(text) - 1, -1, -1):
        if home[k]:
            number, digit = divmod(number, len(home[k]))
            out[k] = home[k][digit]
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


@lru_cache(maxsize=1 << 16)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of a value; the same wherever the value occurs."""
    if kind == "email":
        name, host = value.rsplit("@", 1)
        labels, top = host.rsplit(".", 1)
        return f"{replace_symbols(name, CODE_LETTERS, key)}@{replace_symbols(labels, CODE_LETTERS, key)}.{top}"
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        number = Permutation(key, 1 << 32)(int.from_bytes(bytes(octets), "big"))
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        middle = replace_symbols(digits[1:-1], CODE_LETTERS, key)
        off = int(digits[-1]) - _check_digit(digits[:-1])
        new = iter(digits[0] + middle + str((_check_digit(digits[0] + middle) + off) % 10))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "phone":
        # however it is grouped, with or without country code and leading zero, one number has one surrogate
        lead = re.match(r"(?:\+\d{1,3}(?=[ .(-]))?[^1-9]*", value).end()
        digits = replace_symbols(re.sub(r"\D", "", value[lead:]), CODE_LETTERS, key)
        while digits.startswith("0"):
            # these stand for numbers with one leading zero more
            digits = replace_symbols(digits, CODE_LETTERS, key)
        new = iter(digits)
        return value[:lead] + re.sub(r"\d", lambda _: next(new), value[lead:])
    if kind == "hex_key":
        return replace_symbols(value, HEX_DIGITS, key)
    if kind == "person" and value.isupper() and len(value) > 1 and value.capitalize().upper() == value:
        return surrogate(kind, value.capitalize(), key).upper()
    if kind == "person":
        if value in _FIRST_NAME:
            g, k = _FIRST_NAME[value]
            return FIRST_NAMES[g][Permutation(blake2b(b"first names %d" % g, key=key, digest_size=32).digest(), len(FIRST_NAMES[g]))(k)]
        new = replace_symbols(value, NAME_LETTERS, key, fixed=1)
        while new in _FIRST_NAME:
            # these stand for other first names already
            new = replace_symbols(new, NAME_LETTERS, key, fixed=1)
        return new
    kept = re.match(r"\+\d{1,3}(?=[ .(-])|AKIA|ASIA|[A-Z]{2}(?=\d{2})|", value).end() if kind != "identity" else 0
    return value[:kept] + replace_symbols(value[kept:], CODE_LETTERS, key)


def find_names(text: str, addresses: list[tuple[int, int]]) -> set[str]:
    """The words of persons' names that a text introduces, given where its e-mail addresses stand."""
    found = [m[1] for m in _PERSON.finditer(text)] if any(t in text for t in TITLES) else []
    cued = [m[1] for m in _GREETED.finditer(text)] if any(t in text for t in GREETINGS) else []
    if any(t in text for t in CLOSINGS):
        cued += [m[1] for m in _SIGNED.finditer(text)]
    for start, end in addresses:
        before, after = text[max(0, start - BESIDE):start], text[end:end + BESIDE]
        cued += [m[1] for m in (_BEFORE_ADDRESS.search(before), _AFTER_ADDRESS.match(after)) if m]
        own = {w for w in re.split(r"[\W\d_]+", text[start:end].split("@")[0].lower()) if len(w) > 2}
        cued += [w for side in (before, after) for w in _CAPITALISED.findall(side) if w.lower() in own]
    words = {w for name in found for w in re.split("[ -]", name)} | {w for name in cued for w in re.split("[ -]", name) if w.lower() not in NO_NAMES and w not in TITLES}
    return {w for w in words if len(w) > 1}


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in a text, in order and without overlaps."""
    found = [(m.start(), m.end(), m.lastgroup) for m in _VALUES.finditer(text)] if _MAY_HOLD.search(text) else []
    names = find_names(text, [(start, end) for start, end, kind in found if kind == "email"])
    if names:
        # a person once introduced is also meant where only a name follows
        found += [(m.start(), m.end(), "person") for m in re.finditer(r"\b(?:" + "|".join(map(re.escape, sorted(names))) + r")\b", text)]
    out: list = []
    for f in sorted(found):
        if not out or f[0] >= out[-1][1]:
            out.append(f)
    return out


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """A text with surrogates, and where they stand in it."""
    if not text:
        return text, []
    parts, entities, at, size = [], [], 0, 0
    for start, end, kind in find_entities(text):
        value = text[start:end]
        new = surrogate(kind, value, key)
        size += start - at
        entities.append({"kind": kind, "start": size, "end": size + len(new), "surrogate": new,
                         "source": blake2b(value.encode(), key=key, digest_size=16).hexdigest()})
        parts += [text[at:start], new]
        at, size = end, size + len(new)
    return "".join([*parts, text[at:]]), entities


def with_surrogates(docs: DataFrame, key: str, text: str = "text", keep: list[str] | None = None, entities: str = "entities") -> DataFrame:
    """``docs`` with personal data in the text replaced, and the list of replacements.

    Each entry has the kind, the place in the new text, the surrogate and a keyed
    digest of the value it stands for. Null and empty texts stay as they are. The
    same key gives the same surrogates in every run; keep it as secret as the data.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def make():
        def compute(col):
            done = [replace_entities(t, secret) for t in col.to_pylist()]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string()), ("source", pa.string())])
            return [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.list_(kind))]
        return compute

    new = append(docs, make, [T.StructField(text, T.StringType()), T.StructField(entities, T.ArrayType(ENTITY))], text, keep)
    return new


def surrogate_conflicts(replaced: DataFrame, entities: str = "entities") -> DataFrame:
    """Surrogates that stand for several values, or values with several surrogates: none, if all is well."""
    pairs = replaced.select(F.explode(entities).alias("e")).select("e.kind", "e.surrogate", "e.source").distinct()
    sides = [pairs.groupBy("kind", F.col(c).alias("value")).agg(F.count("*").alias("n")).where("n > 1") for c in ("surrogate", "source")]
    return sides[0].union(sides[1])


def without_conflicts(replaced: DataFrame, entities: str = "entities") -> DataFrame:
    """``replaced`` as it is; an error if a surrogate stands for several values or a value has several."""
    found = surrogate_conflicts(replaced, entities).count()
    if found:
        raise ValueError(f"{found} surrogates or values are not matched one to one")
    return replaced


def document_surrogates(spark: SparkSession, folder: str, key: str = "demonstration key") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return without_conflicts(with_surrogates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), key))

"""Detection of PII and credentials in text, using Spark's native regular expression functions.

Identifiers are detected by format. Person names are detected as a known given name or a title followed by a
capitalized word; each word of a detected name is then matched everywhere else in the same document.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lucia Maria Marie Mary Monika Olivia Patricia Priya "
        "Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Edward Henry Jacques James Javier John Joseph Juan Klaus "
        "Luis Matthew Michael Miguel Mohammed Oliver Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Sr Sra Señor Señora".split()
)

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_FULL_NAME = rf"(?:{'|'.join(_ALL_GIVEN_NAMES)}) (?:(?:\p{{Lu}}\.|{'|'.join(_ALL_GIVEN_NAMES)}) )?{_NAME_WORD}"
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_PERSON = rf"(?=\p{{Lu}}){_WORD_START}(?:{_TITLE}{_NAME_WORD}(?: {_NAME_WORD})?|{_FULL_NAME}){_WORD_END}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_DIGIT_LOOKAHEAD = r"(?= {0,3}[^\s\d]*+\d)"


@dataclass(frozen=True)
class Identifier:
    """An identifier pattern: a preserved prefix (``lead``) that indicates its type, and a sensitive ``body``.

    ``separators`` are ignored when comparing bodies, so differently formatted values resolve to the same entity.
    """

    kind: str
    body: str
    lead: str = ""
    separators: str = ""


# In priority order: the first matching pattern is used.
IDENTIFIERS = (
    Identifier(
        "email", r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
    ),
    Identifier(
        "access_key",
        r"[A-Za-z0-9_-]{15,}[A-Za-z0-9]",
        r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk[-_]",
    ),
    Identifier(
        "secret",
        r"[^\s\"',;<>]{5,}[\p{L}\p{N}]",
        _SECRET_LABEL + r"[\"']? {0,3}(?:=|:" + _DIGIT_LOOKAHEAD + r") {0,3}[\"']?",
    ),
    Identifier("secret", r"(?=[A-Fa-f]*+\d)(?=\d*+[A-Fa-f])\p{XDigit}{32,}+"),
    Identifier("iban", r"\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?", "[A-Z]{2}", " "),
    Identifier(
        "card",
        r"(?<!\d[.,]\d)(?:\d{12,18}+|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
        r"\d",
        " -",
    ),
    Identifier("social_security", r"\d{3}-\d\d-\d{4}", separators="-"),
    Identifier("ip_address", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    Identifier(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", r"(?:\+1[ .-]?)?", " ().-"
    ),
    Identifier(
        "phone", r"\(?\d(?:\)?[ .-]?\d){6,11}", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", " ().-"
    ),
)


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all identifiers and each word of the person names found in the text."""
    person_matches = regexp_extract_all(text, lit(_PERSON), 0)
    person_names = transform(
        person_matches, lambda person: regexp_replace(person, f"^{_TITLE}", "")
    )
    name_words = array_distinct(
        regexp_extract_all(array_join(person_names, " "), lit(_NAME_WORD), 0)
    )
    identifier_pattern = "|".join(
        f"(?:{identifier.lead}){identifier.body}" for identifier in IDENTIFIERS
    )
    alternation = concat_ws(
        "|", lit(identifier_pattern), sort_array(name_words, asc=False)
    )
    return concat(lit(f"{_WORD_START}(?:"), alternation, lit(f"){_WORD_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into ``lead`` and ``body``, plus the ``kind`` and normalized ``value`` identifying its entity."""

    def build_struct(kind: Column, prefix: Column, separators: str) -> Column:
        body = substr(mention, length(prefix) + 1)
        value = lower(translate(body, separators, ""))
        fields = {
            "lead": prefix,
            "body": body,
            "separators": lit(separators),
            "kind": kind,
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def parse_identifier(identifier: Identifier) -> Column:
        # Drop the lookahead: the digit that distinguished a secret from prose may be past the end of the mention.
        pattern = (
            rf"\A({identifier.lead.replace(_DIGIT_LOOKAHEAD, '')}){identifier.body}\z"
        )
        prefix = regexp_extract(mention, pattern, 1)
        return when(
            mention.rlike(pattern),
            build_struct(lit(identifier.kind), prefix, identifier.separators),
        )

    name_kind = when(mention.isin(_ALL_GIVEN_NAMES), GIVEN_NAME).otherwise(FAMILY_NAME)
    return coalesce(
        *map(parse_identifier, IDENTIFIERS), build_struct(name_kind, lit(""), "")
    )

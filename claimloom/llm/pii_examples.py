"""Synthetic training sentences for the PII detector, for use when no annotated text is available.

Each sentence combines a random value with a context, both generated from templates. In a template, # is a digit, ~ a
non-zero digit, ? one or two letters and ^ a hexadecimal digit. The same format is often PII in one context but not in
another, which is what the decision trees have to learn.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

PLACEHOLDERS = {
    "#": string.digits,
    "~": string.digits[1:],
    "?": string.ascii_lowercase,
    "^": "0123456789abcdef",
}

# Templates for the text before a value.
NEUTRAL_PREFIXES = [
    "",
    "???? ?? ????? ",
    "??????, ??? ",
    "?? ?????. ",
    "???????.\n",
    "????? (",
    "????: ",
    "??? | ",
    "### ",
    '??? "',
]
EMAIL_PREFIXES = [
    "Email: ",
    "write to ",
    "contact ???? via ",
    "reach me under ",
    "courriel : ",
    "correo: ",
    "Mail an ",
    "reply to ",
]
IP_PREFIXES = [
    "IP: ",
    "connected from ",
    "client address ",
    "last login from ",
    "the server ",
    "host=",
    "IPv6 ",
]
CARD_PREFIXES = [
    "Card: ",
    "my Visa is ",
    "credit card number ",
    "Mastercard ",
    "Kreditkarte ",
    "carte n° ",
    "tarjeta ",
    "Amex ",
]
PHONE_PREFIXES = [
    "Tel. ",
    "Phone: ",
    "call me on ",
    "my mobile number is ",
    "Fax ",
    "Telefon: ",
    "téléphone : ",
    "teléfono ",
]
REFERENCE_PREFIXES = [
    "Order ",
    "invoice no. ",
    "ISBN ",
    "serial number: ",
    "tracking code ",
    "part ",
    "ticket ",
    "barcode ",
]
VERSION_PREFIXES = ["version ", "build ", "???-", "v"]
ATTACHED_PREFIXES = ["??? 0.", "?????.???/", "???_", "??-", "^^^^?", "~,"]
# Templates for the text after a value.
DELIMITED_SUFFIXES = [
    "",
    " ???? ???",
    ". ????",
    ", ??? ??",
    "\n?????",
    ") ???",
    "! ????",
    "; ??",
    " | ???",
    " ###.##",
    " ####",
    '" ???',
]
ATTACHED_SUFFIXES = ["?^^^^", "_???", "/????", "-??#", ".## ???"]
UNIT_SUFFIXES = [" EUR", " €", " km", " bytes", " people", " views", " units"]

OBFUSCATED_EMAILS = [
    "????.?????@?????.com",
    "???? [at] ????? [dot] org",
    "?????(at)??????.de",
    "??? at ?????? dot com",
    "?????? @ ????.net",
    "????.???[at]?????[dot]fr",
    "?????## AT ???? DOT edu",
    "???{at}????.??",
    "?????@?????[.]com",
    "???? (at) ????? (dot) es",
]
AMBIGUOUS_EMAILS = [
    "??? at ????.com",
    "????? at ?????.org",
    "??????? at ??????.net",
    "???? at ???.de",
]
IP_ADDRESSES = [
    "2###:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    "2###:^^^:^^::^^^^:^",
    "fe80::^^^^:^^^:^^^^:^^^^",
    "2###:^^^::#",
    "1##[.]~#[.]~[.]~#",
    "~#.1##.~#[.]1##",
    "1## dot ~# dot ~ dot ~#",
    "1##.~#.#.1##",
    "~#.~#.1##.~",
]
CARDS = [
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
]
LONG_NUMBERS = ["~" + "#" * extra_digits for extra_digits in (12, 13, 14, 16, 17, 18)]
PHONES = [
    "(###) ###-####",
    "~##-###-####",
    "~##.###.####",
    "+1 (###) ###-####",
    "+~# ## #### ####",
    "+1-###-###-####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0#.##.##.##.##",
    "0###/#######",
    "(0###) ######",
    "0#### ######",
    "~## ### ####",
]
AMBIGUOUS_PHONES = [
    "~#########",
    "0##########",
    "~##-####",
    "~## ####",
    "~########",
    "~## ### ###",
    "~## ## ## ##",
]
DATES_AND_TIMES = [
    "20##-0~-1#",
    "2#.0~.19##",
    "0~/2#/20##",
    "1#-0~-##",
    "19##-20##",
    "19## 19## 20##",
    "20##-1#-0~ 1#",
    "1#:3#:0#",
    "0#:##:##:##",
]
AMOUNTS = [
    "~#####",
    "~######",
    "~#######",
    "~# ### ###",
    "~##.###.###",
    "~###.##",
    "~#.######",
    "~# ~# ~# ~#",
    "~####-####",
]
CODE_SNIPPETS = ["^^:^^:^^:^^:^^:^^", "std::????", "????::add", "::", "?[::~]"]
EMAIL_LOOKALIKES = [
    "????????? at ??????.com",
    "???? at ?????.???",
    "?????? at ~.##",
    "????? at ????.?????",
    "????? @ ~#.##",
    "?? at ??? dot ?????",
]
VERSIONS = ["~.#.~##.9##", "~#.#.3##.#", "3##.###.###.###"]

# Each scenario is (PII kind or None for negative examples, value templates, prefix templates, suffix templates).
SCENARIOS = [
    ("email", OBFUSCATED_EMAILS, NEUTRAL_PREFIXES + EMAIL_PREFIXES, DELIMITED_SUFFIXES),
    ("email", AMBIGUOUS_EMAILS, EMAIL_PREFIXES, DELIMITED_SUFFIXES),
    ("ip", IP_ADDRESSES, NEUTRAL_PREFIXES + IP_PREFIXES, DELIMITED_SUFFIXES),
    ("card", CARDS, NEUTRAL_PREFIXES + CARD_PREFIXES, DELIMITED_SUFFIXES),
    ("card", LONG_NUMBERS, CARD_PREFIXES, DELIMITED_SUFFIXES),
    ("phone", PHONES, NEUTRAL_PREFIXES, DELIMITED_SUFFIXES),
    ("phone", PHONES + AMBIGUOUS_PHONES, PHONE_PREFIXES, DELIMITED_SUFFIXES),
    (
        None,
        CARDS + LONG_NUMBERS + AMBIGUOUS_PHONES + ["~##-###-####", "978-#-##-######-#"],
        REFERENCE_PREFIXES,
        DELIMITED_SUFFIXES,
    ),
    (
        None,
        CARDS + AMBIGUOUS_PHONES,
        ATTACHED_PREFIXES,
        DELIMITED_SUFFIXES + ATTACHED_SUFFIXES,
    ),
    (
        None,
        CARDS + AMBIGUOUS_PHONES,
        NEUTRAL_PREFIXES,
        ATTACHED_SUFFIXES + UNIT_SUFFIXES,
    ),
    (
        None,
        LONG_NUMBERS + AMBIGUOUS_PHONES + AMOUNTS,
        NEUTRAL_PREFIXES,
        DELIMITED_SUFFIXES + UNIT_SUFFIXES,
    ),
    (
        None,
        DATES_AND_TIMES + CODE_SNIPPETS,
        NEUTRAL_PREFIXES + PHONE_PREFIXES + IP_PREFIXES,
        DELIMITED_SUFFIXES,
    ),
    (None, EMAIL_LOOKALIKES + AMBIGUOUS_EMAILS, NEUTRAL_PREFIXES, DELIMITED_SUFFIXES),
    (
        None,
        VERSIONS,
        NEUTRAL_PREFIXES + VERSION_PREFIXES,
        DELIMITED_SUFFIXES + ATTACHED_SUFFIXES,
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, rows_per_scenario: int = 400
) -> DataFrame:
    """Generate deterministic training sentences as `text`, labelled with PII `spans` (`kind`, `start`, `end`)."""
    scenario_index = (col("id") % len(SCENARIOS)).cast("int")

    def sample_field(field_index: int) -> Column:
        templates = from_json(
            lit(json.dumps([row[field_index] for row in SCENARIOS])),
            "array<array<string>>",
        )[scenario_index]
        return _fill_template(
            templates[pmod(F.hash("id", lit(field_index)), size(templates))],
            field_index,
        )

    parts_df = spark.range(0, rows_per_scenario * len(SCENARIOS), 1, 1).select(
        lit([row[0] for row in SCENARIOS])[scenario_index].alias("kind"),
        inline(
            array(
                struct(
                    sample_field(1).alias("value"),
                    sample_field(2).alias("before"),
                    sample_field(3).alias("after"),
                )
            )
        ),
    )
    start = F.length("before")
    spans = array(
        struct("kind", start.alias("start"), (start + F.length("value")).alias("end"))
    )
    text = concat("before", "value", "after").alias("text")
    return parts_df.select(
        text, F.filter(spans, lambda span: span["kind"].isNotNull()).alias("spans")
    )


def _fill_template(template: Column, salt: int) -> Column:
    alphabets = create_map(
        *(lit(item) for pair in PLACEHOLDERS.items() for item in pair)
    )

    def fill_placeholder(character: Column, index: Column) -> Column:
        alphabet = try_element_at(alphabets, character)
        offset = pmod(F.hash("id", lit(salt), index), F.length(alphabet))
        # Vary word lengths so the trees cannot identify templates by length.
        length = when(character == "?", 1 + pmod(F.hash("id", index), 2)).otherwise(1)
        return coalesce(substring(alphabet, offset + 1, length), character)

    return array_join(transform(split(template, ""), fill_placeholder), "")

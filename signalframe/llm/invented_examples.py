"""Generate annotated sentences with synthetic PII and hard negatives for training the PII detector.

Corpora rarely include annotations, and real ones would themselves be personal data. Every value here is
randomly generated from a format template and is not taken from any real person.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

N_EXAMPLES = 12_000

# Character set for each placeholder in a format template; all other characters are literals.
PLACEHOLDERS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
DATE_TEMPLATES = "19##-0#-1#|1#.0#.19##|0#/2#/20##|2# ^~~~~ 19##|1#. ^~~ 20##|^~~~~~ #, 19##|# de ~~~~ de 19##"
# Each entry is (PII kind or None for a hard negative, value formats, context phrases).
TEMPLATE_FAMILIES = (
    (
        "email",
        "~~~~.~~~~~@~~~~~~.com|~é~~.##@~~~~#.~~~~~~~.org|~~ü~~@~~~ö~.de",
        "{}|mail {}|write to <{}>",
    ),
    ("email", "~~~~~ [at] ~~~~~ [dot] org|~~~(at)~~~~.net", "{}|contact: {}"),
    (
        "ip",
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|fe80::%%%%:%%%%|2a0%:%%%%::%",
        "{}|host {}|from IP {}",
    ),
    ("card", "################|4###############", "{}|{}|card {}"),
    (
        "card",
        "#### #### #### ####|####-####-####-####|3### ###### #####",
        "{}|Visa: {}|tarjeta {}",
    ),
    (
        "phone",
        "+# (###) ###-####|+## ## #### ####|+###########|+## #######",
        "{}|call {}",
    ),
    (
        "phone",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0###/#######",
        "{}|{}|Tel. {}",
    ),
    ("phone", "##########|###-####|### ### ###", "phone {}|mobile: {}|fax: {}"),
    ("national_id", "###-##-####", "{}|SSN {}"),
    (
        "national_id",
        "### ## ####|#########",
        "SSN: {}|social security number {}|passport {}",
    ),
    (
        "iban",
        f"DE## #### #### #### #### ##|GB##^^^^{'#' * 14}|ES{'#' * 22}",
        "{}|IBAN {}|account: {}",
    ),
    (
        "secret",
        f"{'%' * 32}|{'%' * 40}|{'*#' * 12}|{'*#**' * 10}",
        'token = "{}"|api_key={}|Bearer {}',
    ),
    (
        "secret",
        f"AKIA{'^^#^' * 4}|ghp_{'*#*' * 12}|sk_live_{'**#' * 8}|xoxb-{'#' * 11}-{'*' * 24}",
        "{}",
    ),
    (
        "address",
        "# ^~~ St|## ^~~~~ Street|#### ^~~~~~~~ ^~~~~~ Avenue|###^ ^~~~~ Road",
        "{}|order to {}",
    ),
    (
        "address",
        "#, rue de la ^~~~|## boulevard ^~~~~~ ^~~~~~~|Calle de ^~~~~~, ##",
        "{}|invoice to {}",
    ),
    (
        "address",
        "^~~~~strasse ##|^~~~~~weg #~|^~~~~~~-^~~~~~~-Allee ###",
        "{}|contact: {}",
    ),
    (
        "birth_date",
        DATE_TEMPLATES,
        "born on {}|DOB: {}|date of birth {}|geboren am {}|née le {}|nacido el {}",
    ),
    (None, DATE_TEMPLATES, "{}|on {}|date: {}|account opened {}"),
    (None, "~~~~@#x.png|~~~~~~@#.#.#|~~~@~~~~|~~~~~@latest", "{}|install {}"),
    (None, "1#:##:##|0#:##:##:##|#:#:#", "{}|time {}"),
    (
        None,
        "20##-0#-1#|19##-19##|1#.0#.20##|0#/2#/19##|20##-1#-2# 1#:##|20## 20## 20## 20##",
        "{}|date: {}",
    ),
    (
        None,
        "#.###.###|## ### ###|######.##|##.######|#######|#########|##########",
        "{}|${}|total {}|{} km",
    ),
    (None, "978-#-###-#####-#|978##########|1############", "{}|ISBN {}|timestamp {}"),
    (
        None,
        f"3.{'#' * 14}|# ## # ### ## #|##.#.#####.###|1##.2##.##.1##|{'#' * 24}",
        "{}|version {}",
    ),
    (
        None,
        f"{'#' * 16}|###-#######-#######|^^##^^^^########",
        "order {}|tracking no. {}",
    ),
    (None, "###-###-####|###-##-####", "serial: {}|part {}"),
    (
        None,
        f"{'%' * 32}|{'%' * 40}|%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
        '{}|commit {}|checksum = "{}"',
    ),
    (
        None,
        "~~~/20##/0#/~~~~~-~~~-~~~~~~|~~~~~~_~~~~~~~_~~~~_v#|^~~~~^~~~~~^~~~~~~~~##",
        "{}|page {}",
    ),
)
FILLER_PHRASES = (
    "the|and so on,|es ist|que la|de los|Then.|see\n|it was -|für die|now!!"
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Generate sentences as ``text``, annotated with their PII ``spans`` (``kind``, ``start``, ``end``).

    Every tenth sentence is uppercased. The output is deterministic.
    """

    def sample(choices: Column, seed: Column | str) -> Column:
        return choices[pmod(F.hash("id", lit(seed)), size(choices))]

    def split_options(options: str) -> Column:
        return split(lit(options), r"\|")

    def fill_placeholder(character: Column, position: Column) -> Column:
        replacements = {
            placeholder: sample(split_options("|".join(alphabet)), position)
            for placeholder, alphabet in PLACEHOLDERS.items()
        }
        return coalesce(
            *(
                when(character == placeholder, replacement)
                for placeholder, replacement in replacements.items()
            ),
            character,
        )

    families = [
        struct(lit(kind).cast("string"), split_options(formats), split_options(phrases))
        for kind, formats, phrases in TEMPLATE_FAMILIES
    ]
    family = inline(array(sample(array(*families), "family"))).alias(
        "kind", "formats", "phrases"
    )
    templates_df = spark.range(n_examples).select("id", family)
    phrase_parts = split(sample(col("phrases"), "phrase"), r"\{\}")
    parts_df = templates_df.select(
        "id",
        "kind",
        concat(
            sample(split_options(FILLER_PHRASES), "before"), lit(" "), phrase_parts[0]
        ).alias("before"),
        array_join(
            transform(split(sample(col("formats"), "format"), ""), fill_placeholder), ""
        ).alias("value"),
        concat(
            phrase_parts[1], lit(" "), sample(split_options(FILLER_PHRASES), "after")
        ).alias("after"),
    )
    text = concat("before", "value", "after")
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda _: isnotnull("kind"))
    augmented_text = when(col("id") % 10 == 0, upper(text)).otherwise(text)
    return parts_df.select(augmented_text.alias("text"), spans.alias("spans"))

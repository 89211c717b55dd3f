"""Generate a small labelled dataset for training the PII tagger, for teams without their own training data.

All values are synthetic. Template placeholders are # for a digit, ^ for an uppercase letter, % for a hex digit,
? for an uppercase letter or digit, * for any letter or digit, and ~ for a lowercase word. Braces delimit the PII span.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from reelwise.runtime import create_literal_df

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "?": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
PII_TEMPLATES = {
    "email": [
        "{~@~.~}",
        "{~.##@~#.~.~}",
        "<{~_~@~.~}>",
        "{~ [at] ~ [dot] ~}",
        "{~ (at) ~ (dot) ~}",
        "{~.~ [at] ~.~}",
    ],
    "ip": [
        "{1##.1##.#.##}",
        "{##.#.1##.#}",
        "{1##.##.##.1##}",
        "{2###:%%%%:%%%%::%%%%}",
        "{" + "%%%%:" * 7 + "%%%%}",
    ],
    "card": [
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{####.####.####.####}",
    ],
    "phone": [
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "tel: {0# ## ## ## ##}",
        "phone: {##########}",
        "Telefon {0### #######}",
    ],
    "national_id": ["{###-##-####}", "SSN: {###-##-####}", "SSN {#########}"],
    "iban": [
        "{^^####################}",
        "IBAN {^^## #### #### #### #### ##}",
        "IBAN: {^^## ^^^^ #### #### #### ##}",
    ],
    "secret": [
        'token = "{' + "%" * 40 + '}"',
        "api_key = '{" + "*" * 32 + "}'",
        "secret: {" + "%" * 32 + "}",
        "password: {^~##~#}",
        "^^_PASSWORD={^~##~#}",
        "--password={~##}",
        "pwd={" + "%" * 12 + "}",
        "~.secret={" + "%" * 20 + "}",
        '"~Token":"{' + "*" * 24 + '}"',
        "https://~.~/~?access_token={" + "%" * 32 + "}&~=#",
        "^^^_SECRET = {" + "?" * 40 + "}",
        "Bearer {" + "*" * 40 + "}",
        "{^^^^" + "?" * 16 + "}",
        "{AKIA" + "?" * 16 + "}",
        "{ASIA" + "^" * 16 + "}",
        "{xoxb-############-" + "*" * 24 + "}",
        "~ = {ghp_" + "*" * 36 + "}",
        "{" + "?" * 26 + "}",
        "{~_" + "*" * 36 + "}",
    ],
    "name": [
        "Mr. {^~ ^~}",
        "Mrs. {^~}",
        "Dr. {^~ ^~}",
        "Ms. {^~ ^~}",
        "Herr {^~ ^~}",
        "Mme {^~}",
        "Sra. {^~ ^~}",
    ],
}
NON_PII_TEMPLATES = [
    *[
        "Version #.#.",
        "version #.",
        "#.##.#",
        "^^ ^^-^^ #.#.",
        "^^^ ^~ ^~ ^~,",
        "^~ ^~",
        "^~. ^~",
        "^~, ^~",
    ],
    *[
        "19##",
        "(20##)",
        "19##-20##",
        "20## 20## 20##",
        "20##-0#-1#",
        "##/##/####",
        "##.##.####",
        "##:##:##",
    ],
    *[
        "#",
        "##",
        "###",
        "#####",
        "#######",
        "##########",
        "#,###,###",
        "$##.##",
        "###-###",
        "## ## ## ## ##",
        "[##]",
    ],
    *[
        "ISBN ###-#-##-######-#",
        "https://~.~/~/####",
        "www.~.~",
        "~.~",
        "~_~",
        "~-~-~",
        "@~",
        "~#",
        "^#",
        "~ = ##",
    ],
    *[
        "commit " + "%" * 40,
        "%" * 32,
        '~ = "~"',
        "token ~",
        "secret ~",
        "password ~",
        "phone ~",
        "Dr. ~",
        "Herr ~",
    ],
    *[
        "~ | ~ | ^~",
        "^^^^^!! ^^!!",
        "~&&& ~.$$$",
        "~~~~",
        "^~~~~",
        "^^^^^^^^^^^^^^^^^^^^",
        "(~)",
        "[~]",
        "~ — ~",
    ],
    *[
        "~=~#",
        "~=####&~=~",
        "^^_^^=^~##~#",
        "~=" + "%" * 40,
        '"~":"' + "%" * 32 + '"',
        "token = ~",
        "token = ~.~()",
    ],
    *[
        "^" * 16,
        "^^^^ " + "^" * 18 + " ^^^",
        "^^^^! ^^^^^! " + "^" * 24,
        "^^^ ^^^^^^ " + "^" * 17 + "!",
    ],
]


def generate_examples(
    spark: SparkSession, rows_per_template: int = 10, seed: int = 0
) -> DataFrame:
    """Return (text, spans) rows, rendering each template `rows_per_template` times with random surrounding words."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in PII_TEMPLATES.items()
        for template in kind_templates
    ] + [(None, template) for template in NON_PII_TEMPLATES]
    return create_literal_df(
        spark,
        [
            _generate_example(kind, template, rng)
            for kind, template in templates
            for _ in range(rows_per_template)
        ],
        EXAMPLE_SCHEMA,
    )


def _generate_example(
    kind: str | None, template: str, rng: random.Random
) -> tuple[str, list[dict]]:
    def sample_filler_words() -> list[str]:
        return rng.choices(
            ["~", "~", "~", "~", "~,", "~.", "~. ^~", "~é~", "~: ^~"],
            k=rng.choice([0, 1, 2, 3, 3]),
        )

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 10)))
        return rng.choice(PLACEHOLDER_ALPHABETS[placeholder[0]])

    prefix = rng.choice(["", "", "^~ "])
    suffix = rng.choice(["", "", ",", ".", ". ^~" if kind == "name" else " ^~"])
    annotated_text = re.sub(
        "[~#^%?*]",
        fill_placeholder,
        " ".join(
            [*sample_filler_words(), prefix + template + suffix, *sample_filler_words()]
        ),
    )
    spans = (
        [
            {
                "kind": kind,
                "start": annotated_text.index("{"),
                "end": annotated_text.index("}") - 1,
            }
        ]
        if kind
        else []
    )
    return re.sub("[{}]", "", annotated_text), spans

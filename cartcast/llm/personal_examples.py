"""Generate distant-supervision training data for the personal data model from unannotated corpora.

Synthetic PII and hard negatives (values that only resemble PII) are inserted into corpus excerpts. The
insertion offsets provide the span annotations. The result can be combined with hand-annotated texts.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.llm.personal_data import luhn_remainder
from cartcast.llm.rows import sample_texts
from cartcast.runtime import materialise
from cartcast.settings import SEED

N_EXAMPLES = 8_000

_EXCERPT_CHARS = 80

# The characters each format placeholder can expand to. A trailing "=" expands to the Luhn check digit.
_PLACEHOLDER_CHARS = {
    "#": "0123456789",
    "%": "123456789",
    "*": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}


class _FormatFamily(NamedTuple):
    """Format templates and possible prefixes (`leads`) for one PII kind, or for hard negatives if `kind` is None."""

    kind: str | None
    formats: tuple[str, ...]
    leads: tuple[str, ...] = ("",)


_FORMAT_FAMILIES = (
    _FormatFamily(
        "email",
        (
            "?????@?????.com",
            "???.##@???#.?????.org",
            "?é??.???@????.fr",
            "???? [at] ????? [dot] net",
            "???(at)???.de",
        ),
        ("", "", "mail ", "contact: "),
    ),
    _FormatFamily(
        "ip",
        (
            "1##.%#.#.%#",
            "%#.1##.1##.#",
            "2001:db8:%***::%*",
            "2001:db8:****:****:***:****:**:****",
            "fe80::%***:****",
        ),
        ("", "", "host ", "login from "),
    ),
    _FormatFamily(
        "card",
        (
            "###############=",
            "4### #### #### ###=",
            "5###-####-####-###=",
            "37## ###### ####=",
        ),
        ("", "", "card ", "Visa number: "),
    ),
    # A card number with a mistyped digit fails the Luhn check but still leaks nearly the whole number.
    _FormatFamily(
        "card",
        ("################", "#### #### #### ####", "####-####-####-####"),
        ("", "", "card "),
    ),
    _FormatFamily(
        "phone",
        (
            "+% (###) ###-####",
            "+%# ## #### ####",
            "(%##) ###-####",
            "%##-###-####",
            "0% ## ## ## ##",
            "0%#/#######",
        ),
        ("", "", "call ", "Tel. ", "reach me at "),
    ),
    _FormatFamily(
        "phone",
        ("%#########", "%##-####", "%##.###.####", "0%## ######"),
        ("phone ", "cell: ", "fax ", "Tel. "),
    ),
    _FormatFamily(
        "ssn", ("1##-%#-###%", "4##-%#-###%"), ("", "SSN ", "social security number ")
    ),
    _FormatFamily(
        "iban",
        ("DE## #### #### #### #### ##", "GB##WEST##############", "BE##############"),
        ("", "IBAN "),
    ),
    _FormatFamily(
        None,
        (
            "%###############",
            "%###########",
            "%##-###-####",
            "%#########",
            "%##-##-####",
            "%### #### ####",
        ),
        ("order ", "invoice no. ", "tracking number ", "serial ", "item #", "ref: "),
    ),
    _FormatFamily(
        None,
        ("%.#.#", "%.%#.#.%###", "%#.#.%####", "%.#.#.#.#"),
        ("", "version ", "v", "build ", "section "),
    ),
    _FormatFamily(
        None,
        (
            "20##-0%-1#",
            "1#.0%.20##",
            "0%/1#/19##",
            "19##-20##",
            "20##-0%-2# 1#:3#:0#",
            "1#:2#:4#",
            "19##",
        ),
    ),
    _FormatFamily(
        None,
        (
            "%##",
            "%#.##",
            "%###.##",
            "%#####",
            "% ### ###",
            "%## ### ###",
            "%######## bytes",
            "%#.######",
        ),
    ),
    _FormatFamily(
        None,
        (
            "16########",
            "17###########",
            "978-#-##-######-#",
            "19## 19## 20## 20##",
            "%# %# %# %# %#",
        ),
    ),
    _FormatFamily(
        None,
        (
            "*" * 32,
            "****a0#########f****",
            "**c############e**",
            "********-****-****-****-************",
        ),
    ),
    _FormatFamily(
        None,
        (
            "?????@%.#.#",
            "????@latest",
            "%@%#",
            "add::face",
            "%#:%#:%#",
            "%#-%##",
            "%########",
        ),
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES, seed: int = SEED
) -> DataFrame:
    """Return `n_examples` rows of `text` and `personal_data` for `fit_span_model`, independent of input row order.

    Excerpts come from at most `n_examples` documents, with digits and at signs removed so that they contribute
    no unlabelled PII. If there is no text to sample, the synthetic values have no surrounding excerpt.
    """

    def random_index(n: str | int, *salts: str) -> str:
        return f"int(pmod(xxhash64({seed}L, id, {', '.join(salts)}), {n}))"

    def random_choice(options: str, salt: str) -> str:
        return f"{options}[{random_index(f'size({options})', literals.text(salt))}]"

    excerpts = _sample_excerpts(docs, n_examples, seed)
    examples = docs.sparkSession.range(n_examples).withColumn(
        "excerpt_no", F.col("id") % max(excerpts.count(), 1)
    )
    examples = examples.join(F.broadcast(excerpts), "excerpt_no", "left").fillna("")

    families = f"array({', '.join(map(_family_to_sql, _FORMAT_FAMILIES))})"
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substring('{options}', 1 + {random_index(len(options), 'place')}, 1)"
        for placeholder, options in _PLACEHOLDER_CHARS.items()
    )
    template_chars = f"split({random_choice('family.formats', 'format')}, '')"
    filled_chars = f"transform({template_chars}, (mark, place) -> CASE mark {when_clauses} ELSE mark END)"
    check_digit = (
        f"string((10 - {luhn_remainder("translate(value, '= -', '0')")}) % 10)"
    )
    span = "struct(family.kind AS kind, length(before) AS start, length(before) + length(value) AS end)"
    return (
        examples.withColumn("family", F.expr(random_choice(families, "family")))
        .withColumn("value", F.expr(f"array_join({filled_chars}, '')"))
        .withColumn(
            "value",
            F.expr(
                f"if(endswith(value, '='), replace(value, '=', {check_digit}), value)"
            ),
        )
        .withColumn(
            "before",
            F.expr(f"concat(before, ' ', {random_choice('family.leads', 'lead')})"),
        )
        .selectExpr(
            f"concat(before, value, {random_choice("array(' ', ' ', '. ', ', ')", 'gap')}, after) AS text",
            f"if(family.kind IS NULL, array(), array({span})) AS personal_data",
        )
    )


def _sample_excerpts(docs: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample up to `n` short excerpts, numbered from 0 and split into `before` and `after` halves."""
    sampled = sample_texts(docs.select("text"), n, seed).filter("text != ''")
    start = (
        f"1 + int(pmod(xxhash64(draw), greatest(length(text) - {_EXCERPT_CHARS}, 1)))"
    )
    excerpt_sql = f"translate(substring(text, {start}, {_EXCERPT_CHARS}), '0123456789@', '') AS part"
    excerpts = (
        sampled.selectExpr("draw", excerpt_sql)
        .distinct()
        .orderBy("draw", "part")
        .limit(n)
    )
    return materialise(
        excerpts.select(
            (F.row_number().over(Window.orderBy("draw", "part")) - 1).alias(
                "excerpt_no"
            ),
            F.expr(f"left(part, {_EXCERPT_CHARS // 2}) AS before"),
            F.expr(f"substring(part, {_EXCERPT_CHARS // 2 + 1}) AS after"),
        )
    )


def _family_to_sql(family: _FormatFamily) -> str:
    kind = "string(NULL)" if family.kind is None else literals.text(family.kind)
    formats, prefixes = (
        ", ".join(map(literals.text, options))
        for options in (family.formats, family.leads)
    )
    return f"struct({kind} AS kind, array({formats}) AS formats, array({prefixes}) AS leads)"

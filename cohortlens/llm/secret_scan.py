"""Finding and blanking out credentials with built-in functions only.

One pass indexes the trigrams that the rules ask for. Each rule's pattern then runs only on the documents that its
trigram query selects, so further rules cost little. A rule without a mandatory trigram runs on every document.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions.expressions import array_literal, literal
from cohortlens.llm.spans import transform_matches, let, ordered, kind_sort_key, redact
from cohortlens.llm.trigrams import MATCH_ALL, SLOT, TrigramIndex, build_trigram_query
from cohortlens.operators.placement import as_lookup


@dataclass(frozen=True)
class SecretRule:
    """A match of `pattern`, which must never be empty, is a secret if its `group` has `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# After the three general rules come the published token formats of common services.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:[^-]++|-(?!-))*+-----END [A-Z ]+-----",
    ),
    SecretRule(
        "cut_private_key",
        r"PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{40,}+)++(?![\sA-Za-z0-9+/=]{0,80}-----END)",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
    SecretRule("bearer", r"\bBearer (?=[A-Za-z._~+/-]*+[0-9])[\w.~+/-]{20,}=*"),
    SecretRule("basic_auth", r": Basic [A-Za-z0-9+/]{16,}={0,2}"),
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule(
        "aws_secret", r"""(?i)_access_key["']? *+[:=] *+["']?[A-Za-z0-9+/]{40}"""
    ),
    SecretRule("azure_storage", r"AccountKey=[A-Za-z0-9+/]{86}=="),
    SecretRule("google_api", r"\bAIza[\w-]{35}"),
    SecretRule("google_oauth", r"\b(?:ya29\.[\w-]{30,}|GOCSPX-[\w-]{28})"),
    SecretRule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "slack_webhook", r"slack\.com/\w{8,9}/T[A-Z0-9]++/[A-Z0-9]++/[A-Za-z0-9]{20,}"
    ),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{20,}"),
    SecretRule("square", r"\bsq0(?:atp|csp)-[\w-]{22,}"),
    SecretRule("shopify", r"\bshp(?:at|ca|pa|ss)_[A-Fa-f0-9]{32}"),
    SecretRule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("docker", r"\bdckr_pat_[\w-]{27,}"),
    SecretRule("digitalocean", r"\bdo[opr]_v1_[a-f0-9]{64}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z0-9]{34,}"),
    SecretRule("vault", r"\bhv[bs]\.[\w-]{24,}"),
    SecretRule("telegram", r"\b[0-9]{8,10}:AA[\w-]{33}"),
    SecretRule("service_key", r"(?<![\w-])sk-(?=[A-Za-z_-]*+[0-9])[\w-]{32,}"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add `spans`: the `kind`, `start` and `end` of each secret in `text`, by start and then by rule.

    Spans of different kinds may overlap. A null or empty text has no spans, and a long one is read whole. `doc_id` only
    places a row in the index, so it may be null or repeated: each row gets the spans of its own text. Rows keep their
    columns, but for one named `spans`. No rows give no rows.
    """
    rows, spans = _prepare_scan(documents.drop("spans"), rules)
    return rows.selectExpr("scanned.*", f"{spans} AS spans")


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """The same rows and columns, with each span that `find_secrets` finds replaced by its kind."""
    rows, spans = _prepare_scan(documents, rules)
    return redact(rows, "scanned.*", spans)


def _prepare_scan(
    documents: DataFrame, rules: Sequence[SecretRule]
) -> tuple[DataFrame, str]:
    """The documents as `scanned`, beside the rules that they are candidates for, and an expression for their spans."""
    queries = {
        number: build_trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    due = f"cast({array_literal(queries.keys() - indexed.keys())} AS array<int>)"
    rows = documents.alias("scanned")
    if indexed:
        index = TrigramIndex(
            documents, set().union(*(query.trigrams() for query in indexed.values()))
        )
        candidates = as_lookup(index.candidates(indexed)).alias("candidates")
        rows = rows.join(candidates, expr(f"{SLOT} = candidates.slot"), "left")
        due = f"concat({due}, coalesce(candidates.numbers, array()))"
    return rows, ordered(
        _verified_spans_expr(rules, due),
        "span.start",
        kind_sort_key([rule.kind for rule in rules]),
    )


def _verified_spans_expr(rules: Sequence[SecretRule], due: str) -> str:
    """The spans that the rules with the numbers in `due` find."""
    fields = (
        ", ".join(f"'{name}', {literal(value)}" for name, value in asdict(rule).items())
        for rule in rules
    )
    table = f"array({', '.join(f'named_struct({row})' for row in fields)})"
    span = "named_struct('kind', rule.kind, 'start', start, 'end', stop)"
    matches = transform_matches(
        "rule.pattern",
        f"if(length(secrets[nth]) >= rule.min_length, {span}, NULL)",
        secrets="regexp_extract_all(text, rule.pattern, rule.group)",
    )
    return f"filter(flatten(transform({due}, number -> {let(matches, rule=f'{table}[number]')})), s -> s IS NOT NULL)"

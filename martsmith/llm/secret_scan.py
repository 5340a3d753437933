"""Detect secrets in text and classify them by owner count, using only native Spark expressions.

A key that appears under many unrelated owners was copied from documentation. One that looks random and has a single
owner is probably live, however many of that owner's repositories contain it. Only hashes of the candidates are
stored and shuffled, never their plaintext.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    count,
    exists,
    flatten,
    inline,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    when,
)

from martsmith.llm.runtime import CheckpointWorkspace
from martsmith.llm.skew import skew_join
from martsmith.llm.spans import (
    literal_struct_array,
    find_matches,
    record,
    text_or_empty,
)
from martsmith.operators.frames import alias_columns
from martsmith.sources.scratch import materialize

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"
LIVE = "live"
MIN_ENTROPY_BITS = 2.75

# Words commonly used in place of a real credential.
PLACEHOLDER_WORDS = "changeme dummy example fake insert password placeholder redacted sample secret todo xxxx your"
# Minimum fraction of a secret those words must cover, since a long random key can contain a short one by chance.
MIN_PLACEHOLDER_SHARE = 1 / 6


@dataclass(frozen=True)
class SecretDetector:
    """Detects one kind of secret in texts that contain any of the ``markers``, or in all texts if there are none.

    The secret is the match without its ``lead`` prefix, and must have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    lead: str = ""
    min_length: int = 1
    markers: tuple[str, ...] = ()


GENERIC_DETECTORS = (
    SecretDetector(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=6,
        markers=(":", "="),
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", markers=("AKIA",)),
    SecretDetector("hex", r"[0-9a-f]{24,}"),
)

# Published token formats of common services, and credentials in standard locations.
FORMAT_DETECTORS = (
    SecretDetector(
        "github",
        r"(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{50,})",
        markers=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_"),
    ),
    SecretDetector("gitlab", r"glpat-[\w-]{20,}", markers=("glpat-",)),
    SecretDetector("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}", markers=("xox",)),
    SecretDetector("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}", markers=("k_live_",)),
    SecretDetector("google", r"AIza[\w-]{35}", markers=("AIza",)),
    SecretDetector("npm", r"npm_[A-Za-z0-9]{36}", markers=("npm_",)),
    SecretDetector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", markers=(".eyJ",)
    ),
    SecretDetector(
        "bearer", r"[\w.~+/-]{20,}+=*", lead="Bearer ", markers=("Bearer ",)
    ),
    SecretDetector(
        "url_password",
        r"[^\s/@]{6,128}+(?=@)",
        lead=r"://[^\s:/@]{1,64}+:",
        markers=("://",),
    ),
    SecretDetector(
        "private_key",
        r"[A-Za-z0-9+/=\s]{64,}+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        markers=("PRIVATE KEY-----",),
    ),
)
DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``kind``, ``start``, ``end`` (code points), ``secret_sha256``, the
    secret's corpus-wide ``occurrences``, ``repositories`` and ``owners`` counts, and a ``verdict``.

    The first matching verdict applies: ``example`` with at least ``min_example_owners`` owners, ``placeholder`` if
    the secret does not look random, ``shared`` with several owners, otherwise ``live``. A null in ``owner_col`` or
    ``repository_col`` counts as one distinct value. Kinds are searched separately and may overlap. Null and empty
    texts produce no rows. Duplicate rows produce duplicate findings but add no owner or repository.
    """
    candidates = docs.select(
        "doc_id", "text", *alias_columns(owner=owner_col, repository=repository_col)
    )
    candidates = candidates.select(
        "doc_id", "owner", "repository", inline(_find_candidates(text_or_empty()))
    )
    candidates = candidates.withColumns(
        {"secret_sha256": sha2("secret", 256), "random": _looks_random(col("secret"))}
    )
    verdict = (
        when(col("owners") >= min_example_owners, EXAMPLE)
        .when(~col("random"), PLACEHOLDER)
        .when(col("owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    with CheckpointWorkspace() as workspace:
        candidates = workspace.store(candidates.drop("secret"))
        with_counts = skew_join(
            candidates,
            workspace.store(_compute_ownership_counts(candidates)),
            "secret_sha256",
            "occurrences",
        )
        columns = [
            "doc_id",
            "kind",
            "start",
            "end",
            "secret_sha256",
            "occurrences",
            "repositories",
            "owners",
        ]
        return materialize(with_counts.select(*columns, verdict.alias("verdict")))


def _find_candidates(text: Column) -> Column:
    def passes_prefilter(detector: Column) -> Column:
        return (size(detector["markers"]) == 0) | exists(
            detector["markers"], lambda marker: text.contains(marker)
        )

    def run_detector(detector: Column) -> Column:
        def to_candidate(match: Column) -> Column:
            secret = regexp_replace(
                match["value"], concat(lit("^"), detector["lead"]), ""
            )
            return record(
                kind=detector["kind"],
                start=match["start"],
                end=match["end"],
                secret=secret,
            )

        candidates = transform(
            find_matches(text, concat(detector["lead"], detector["pattern"])),
            to_candidate,
        )
        return F.filter(
            candidates,
            lambda candidate: length(candidate["secret"]) >= detector["min_length"],
        )

    schema = "kind string, pattern string, lead string, min_length int, markers array<string>"
    return flatten(
        transform(
            F.filter(
                literal_struct_array(list(map(asdict, DETECTORS)), schema),
                passes_prefilter,
            ),
            run_detector,
        )
    )


def _compute_ownership_counts(candidates: DataFrame) -> DataFrame:
    """Compute exact distinct counts in stages, so that a very common secret's rows never all go to one task."""
    per_repository = candidates.groupBy("secret_sha256", "owner", "repository").agg(
        count("*").alias("occurrences")
    )
    per_owner = per_repository.groupBy("secret_sha256", "owner").agg(
        *alias_columns(occurrences=F.sum("occurrences"), repositories=count("*"))
    )
    return per_owner.groupBy("secret_sha256").agg(
        *alias_columns(
            occurrences=F.sum("occurrences"),
            repositories=F.sum("repositories"),
            owners=count("*"),
        )
    )


def _looks_random(secret: Column) -> Column:
    """Check that the secret is not a placeholder or plain words, and has enough Shannon entropy per character."""
    frequencies = transform(
        array_distinct(split(secret, "")),
        lambda char: 1 - length(replace(secret, char)) / length(secret),
    )
    entropy = aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))
    stripped = regexp_replace(secret, f"(?i){'|'.join(PLACEHOLDER_WORDS.split())}", "")
    placeholder_share = (length(secret) - length(stripped)) / length(secret)
    is_placeholder = (placeholder_share >= MIN_PLACEHOLDER_SHARE) | secret.rlike(
        r"^(?:[a-z_.-]+|[A-Z_]+)\z"
    )
    return ~is_placeholder & (entropy >= MIN_ENTROPY_BITS)

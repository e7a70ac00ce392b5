"""Default training data for the secret detection model: synthetic credentials in public formats and long non-secret tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from frayscan.llm.secrets import NON_SECRET_PREFIX
from frayscan.llm.specimens import TemplateFiller, sample_vocabulary
from frayscan.session import configure_session

# Token formats as documented by their issuers. The last entry holds negative examples: long non-secret tokens.
SECRET_FORMAT_TEMPLATES = {
    "access": ["{AKIA|ASIA}{base32:16}"],
    "github": ["{ghp_|gho_|ghs_}{base62:36}", "github_pat_{base62:22}_{base62:59}"],
    "gitlab": ["glpat-{base64url:20}"],
    "google": ["AIza{base64url:35}"],
    "hex": ["{hex:32}", "{hex:40}", "{hex:64}"],
    "jwt": ["eyJ{base64url:17-33}.eyJ{base64url:20-60}.{base64url:43}"],
    "npm": ["npm_{base62:36}"],
    "random": ["{base62:24-48}", "{base64:40}", "{base64:43}=", "{base64url:32-43}"],
    "sendgrid": ["SG.{base64url:22}.{base64url:43}"],
    "slack": ["{xoxb-|xoxp-}{digit:11-13}-{digit:11-13}-{base62:24}"],
    "stripe": ["{sk_live_|rk_live_|sk_test_}{base62:24-34}"],
    "upperhex": ["{HEX:32}", "{HEX:40}", "{HEX:64}"],
    NON_SECRET_PREFIX: [
        "{word}{word}{word}",
        "{Word}{word}{word}",
        "{WORD}{WORD}{WORD}",
        "{word}-{word}-{word}{-2|-2024|}",
        "{word}_{word}_{word}{_v2|64|}",
        "{word}{Word}{Word}{Word}",
        "{Word}{Word}{Word}{Word}",
        "{WORD}_{WORD}_{WORD}",
        "{word}{digit:0-2}.{word}.{word}",
        "{word}.{word}.{Word}{Word}",
        "{word}{word}.{digit:1-3}",
        "{/|//|}{word}/{word}/{word}.{html|txt|py}",
        "//{word}.com/{number:1990-2030}/{digit:2}/{word}-{word}",
        "{word}-{number:0-20}.{number:0-20}.{number:0-20}.tar.gz",
        "{digit:20-30}",
        "{number:1990-2030}-{digit:2}-{digit:2}T{digit:2}-{digit:2}-{digit:2}.{digit:3}Z",
        "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
        "{--------------------|====================|____________________}",
    ],
}


def generate_synthetic_credentials(
    docs: DataFrame, n_per_template: int = 120
) -> DataFrame:
    """Generate (`format`, `value`) rows for `train_secret_model`. Non-secret tokens use words sampled from `docs`."""
    spark = configure_session(docs.sparkSession)
    word_lists = {"word": [word for word in sample_vocabulary(docs) if word.isascii()]}
    templates = [
        (f"{NON_SECRET_PREFIX}{index}" if name == NON_SECRET_PREFIX else name, template)
        for name, format_templates in SECRET_FORMAT_TEMPLATES.items()
        for index, template in enumerate(format_templates)
    ]

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeded_templates = [
                (seed, *templates[seed % len(templates)])
                for seed in batch["id"].to_pylist()
            ]
            values = [
                TemplateFiller(seed, word_lists).fill([template])
                for seed, _, template in seeded_templates
            ]
            yield pa.record_batch(
                {"format": [name for _, name, _ in seeded_templates], "value": values}
            )

    return spark.range(n_per_template * len(templates)).mapInArrow(
        generate_batches, "format string, value string"
    )

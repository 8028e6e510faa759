"""Configuration options and their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_ATTEMPTS = 5
LIST_LENGTH = 10

# Request URL templates by fetch kind; [app_id] is replaced with the decimal app id.
URL_TEMPLATES = {
    "details": "https://store.example.com/api/details?ids=[app_id]",
    "page": "https://stats.example.org/app/[app_id]",
}

# Output name templates; [timestamp] is replaced with the run timestamp and [format] with the output format.
OUTPUT_NAMES = {
    "inventories": "inventories_[timestamp].jsonl",
    "directory": "directory_[timestamp].parquet",
    "details": "details_[timestamp].jsonl",
    "pages": "pages_[timestamp].jsonl",
    "app_table": "app_table_[timestamp].csv",
    "tag_matrix": "tag_matrix_[timestamp].csv",
    "master_table": "master_table_[timestamp].csv",
    "scores": "scores_[timestamp].parquet",
    "recommendations": "recommendations_[timestamp].[format]",
    "fetch_worklist": "fetch_worklist_[timestamp].jsonl",
    "crawl_schedule": "crawl_schedule_[timestamp]",
    "directory_documents": "directory_documents_[timestamp]",
    "compacted_archive": "compacted_archive_[timestamp]",
    "cleaned_archive": "cleaned_archive_[timestamp]",
    "erasure_receipts": "erasure_receipts_[timestamp].jsonl",
    "typed_apps": "typed_apps_[timestamp].parquet",
    "user_worklist": "user_worklist_[timestamp].txt",
    "model": "model_[timestamp]",
    "holdout_errors": "holdout_errors_[timestamp].jsonl",
    "player_sketches": "player_sketches_[timestamp].parquet",
    "segment_centres": "segment_centres_[timestamp].parquet",
    "line_counts": "line_counts_[timestamp].jsonl",
    "quarantine": "quarantine_[timestamp]",
    "progress": "progress_[timestamp]",
}


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training a matrix factorisation model.

    Setting `confidence` enables implicit feedback: rated pairs have target 1 and weight 1 + confidence * rating,
    and all other pairs have target 0 and weight 1.
    """

    factors: int = 5
    iterations: int = 5
    regularisation: float = 0.01
    confidence: float | None = None
    seed: int = 7

    def __post_init__(self):
        if min(self.factors, self.iterations) < 1 or self.regularisation <= 0:
            raise ValueError("factors, iterations and regularisation must be positive")


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    `stored_table` is the path of the stored app table, either absolute or relative to the output folder. The
    table can also be registered in the Spark SQL catalog as `stored_table_name`, and exported to a database
    using the Spark JDBC writer options in `jdbc`.

    Recommendations are written as one JSON line per user or, with `single_document`, as one JSON object split
    across part files. With `strict`, any invalid input fails the run in addition to being quarantined.
    """

    max_attempts: int = MAX_ATTEMPTS
    crawlers: int = 8
    url_templates: Mapping[str, str] = field(default_factory=URL_TEMPLATES.copy)
    list_length: int = LIST_LENGTH
    exclude_owned: bool = False
    single_document: bool = False
    strict: bool = False
    training: Training = Training()
    stored_table: str = "stored_apps"
    stored_table_name: str | None = None
    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)
    output_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if min(self.max_attempts, self.crawlers, self.list_length) < 1:
            raise ValueError(
                "max_attempts, crawlers and list_length must be at least 1"
            )
        if {
            kind: "[app_id]" in url for kind, url in self.url_templates.items()
        } != dict.fromkeys(URL_TEMPLATES, True):
            raise ValueError(
                f"url_templates needs an address with [app_id] for each of {', '.join(URL_TEMPLATES)}"
            )
        for output, template in self.output_names.items():
            if output not in OUTPUT_NAMES:
                raise ValueError(
                    f"unknown output {output!r}; the outputs are {', '.join(OUTPUT_NAMES)}"
                )
            if "[timestamp]" not in template:
                raise ValueError(
                    f"the name of {output!r} needs [timestamp], or runs would share it"
                )
        if len(set({**OUTPUT_NAMES, **self.output_names}.values())) < len(OUTPUT_NAMES):
            raise ValueError("two outputs have the same name")

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the field names. Unknown keys raise an error."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        return cls(**{**values, "training": Training(**values.get("training", {}))})

    def output_name(self, output: str, timestamp: str, output_format: str) -> str:
        template = self.output_names.get(output, OUTPUT_NAMES[output])
        return template.replace("[timestamp]", timestamp).replace(
            "[format]", output_format
        )


DEFAULTS = Settings()

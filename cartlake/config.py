"""Lake configuration, loaded from a JSON file."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from cartlake.lake import Lake
from cartlake.plans.bronze import Sources
from cartlake.sources.documents import Collection
from cartlake.sources.relational import Database


@dataclass(frozen=True)
class Config:
    """Configuration for a lake and its data sources."""

    lake: Lake
    sources: Sources
    translations: Collection

    @classmethod
    def read(cls, path: str) -> "Config":
        """Load a file like `examples/lake.json`, expanding `${NAME}` environment variables (e.g. for passwords)."""
        settings = json.loads(
            Path(path).read_text("utf-8"), object_hook=_expand_env_vars
        )
        database = Database(**settings["database"]) if "database" in settings else None
        sources = Sources(**settings["sources"], database=database)
        return cls(
            Lake(settings["lake_root"]), sources, Collection(**settings["translations"])
        )


def _expand_env_vars(section: dict) -> dict:
    return {
        key: (
            re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
            if isinstance(value, str)
            else value
        )
        for key, value in section.items()
    }

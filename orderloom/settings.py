"""A deployment's settings, read from a TOML file. ``settings.example.toml`` shows all of them."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from orderloom.errors import SettingsError
from orderloom.plans.database_report import DatabaseTables
from orderloom.plans.hourly_report import ReportSettings
from orderloom.sources.database import Database
from orderloom.sources.topic import KafkaTopic, ParquetTopic, Topic


@dataclass(frozen=True)
class Settings:
    """Data locations and report configuration for a deployment.

    ``topic`` and ``catalog_csv`` default to the warehouse's ``order_messages`` and
    ``product_csv``. ``spark`` holds the Spark session configuration.
    """

    warehouse: str
    catalog_csv: str | None = None
    topic: Topic | None = None
    database: Database | None = None
    database_tables: DatabaseTables = DatabaseTables()
    report: ReportSettings = ReportSettings()
    spark: Mapping[str, Any] = field(default_factory=dict)


def read_settings(path: str) -> Settings:
    """Load settings from ``path``, raising ``SettingsError`` for unknown or missing keys."""
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"Cannot read {path}: {error}") from error

    section_types = {
        "topic": ParquetTopic if "path" in config.get("topic", {}) else KafkaTopic,
        "database": Database,
        "database_tables": DatabaseTables,
        "report": ReportSettings,
    }
    sections = {
        name: _build_section(
            section_type, _resolve_password(config[name]), f"[{name}] of {path}"
        )
        for name, section_type in section_types.items()
        if name in config
    }
    return _build_section(Settings, config | sections, path)


def _resolve_password(section: Mapping[str, Any]) -> dict[str, Any]:
    """Copy ``section``, replacing ``password_env`` with the password from that variable."""
    values = dict(section)
    if env_var := values.pop("password_env", None):
        if env_var not in os.environ:
            raise SettingsError(f"The environment variable {env_var} is not set.")
        values["password"] = os.environ[env_var]
    return values


def _build_section(section_type: type, values: Mapping[str, Any], location: str):
    try:
        return section_type(**values)
    except TypeError as error:
        raise SettingsError(f"In {location}: {error}") from error

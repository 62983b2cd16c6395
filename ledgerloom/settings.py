"""Settings for report recipients, email links and publish directories."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Per-deployment email addresses, links and directories. Separate multiple addresses with ``;``."""

    support_addr: str = "support@mail.example"
    expenses_addr: str = "expenses@mail.example"
    compliance_addr: str = "compliance@mail.example"
    reconciliations_addr: str = "reconciliations@mail.example"
    sales_ledger_addr: str = "sales-finance@mail.example"
    customs_addr: str = "customs@mail.example"
    # Substring replacements for roster addresses that cannot receive email.
    mail_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"@labs.example": "@mail.example"}
    )

    reports_link: str | None = None
    dashboards_link: str = "https://boards.example"
    group_link: str = "https://groups.example/members?group="

    # Directories that reports are published to and notification jobs watch.
    reports_folder: str = "reports"
    timecards_folder: str = "timecard_out"

    @classmethod
    def read(cls, path: str) -> Settings:
        """Load settings from a TOML file keyed by field name. Omitted fields keep their defaults."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def link_sentence(self) -> str:
        """The closing sentence of a notification, linking to the reports. Empty if no link is configured."""
        return f" All reports are at {self.reports_link}" if self.reports_link else ""


DEFAULT_SETTINGS = Settings()

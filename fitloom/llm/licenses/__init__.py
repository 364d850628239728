"""License detection by matching digests of canonicalized text."""

from fitloom.llm.licenses.catalogue import known_licenses, read_license_folder
from fitloom.llm.licenses.scan import license_digests, scan_licenses

__all__ = ["known_licenses", "license_digests", "read_license_folder", "scan_licenses"]

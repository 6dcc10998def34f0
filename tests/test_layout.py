"""The library imports on its own: no module depends on the registration or check folders."""

import os
import subprocess
import sys

CHECK = """
import importlib, pkgutil, sys
import fleetyard
for info in pkgutil.walk_packages(fleetyard.__path__, prefix="fleetyard."):
    importlib.import_module(info.name)
bad = [n for n in sys.modules if n == "_checks" or n.startswith("_checks.") or n == "__spark_entry__"]
assert not bad, bad
"""


def test_every_module_imports_without_registration_code():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run([sys.executable, "-c", CHECK], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr

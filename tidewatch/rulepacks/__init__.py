"""Rule packs shipped with the library (YAML detection rules)."""

from importlib import resources


def shipped_rule_files() -> list[tuple[str, str]]:
    """(file name, YAML text) of every shipped rule, in file-name order."""
    folder = resources.files(__name__) / "shipped"
    return sorted((p.name, p.read_text(encoding="utf-8")) for p in folder.iterdir()
                  if p.name.endswith(".yml"))

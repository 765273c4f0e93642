"""Templates for detecting license notices in documents."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice and its matching criteria.

    Attributes:
        label: The label reported for a match. Several templates may share a label.
        text: The notice text. Matching ignores case and punctuation.
        key_phrases: Phrases from the text that must appear verbatim in a match.
        min_coverage: The minimum fraction of the text's IDF weight required for a match.
        drift: The maximum distance, in words, between a word and its expected position.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.7
    drift: int = 3

    @classmethod
    def phrase(cls, label: str, text: str) -> Template:
        """Create a template that matches only the exact phrase."""
        return cls(label, text, (text,), min_coverage=1.0, drift=0)


# Standalone phrases that indicate a license family.
PHRASES = (
    Template.phrase("cc-by", "cc by"),
    Template.phrase("gpl", "general public license"),
    Template.phrase("reserved", "all rights reserved"),
)

# Standard headers and one-line notices for common public licenses.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mit", "Licensed under the MIT License", ("MIT License",), min_coverage=0.5
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template(
        "cc0-1.0",
        "CC0 1.0 Universal Public Domain Dedication",
        ("CC0",),
        min_coverage=0.4,
    ),
    *(
        template
        for label, name, version in (
            ("gpl-2.0", "GNU General Public License", "version 2"),
            ("gpl-3.0", "GNU General Public License", "version 3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
            ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
            ("agpl-3.0", "GNU Affero General Public License", "version 3"),
        )
        for template in (
            Template(label, f"under the {name}, {version}", (name, version)),
            Template(
                label,
                f"under the terms of the {name} as published by the Free Software Foundation, "
                f"either {version} of the License",
                (name, version),
            ),
        )
    ),
    *(
        Template(
            f"{code.replace(' ', '-').lower()}-4.0",
            text,
            (key_phrase,),
            min_coverage=0.4,
        )
        for code, name in (
            ("CC BY", "Attribution"),
            ("CC BY-SA", "Attribution-ShareAlike"),
            ("CC BY-ND", "Attribution-NoDerivatives"),
            ("CC BY-NC", "Attribution-NonCommercial"),
            ("CC BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("CC BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for text, key_phrase in (
            (f"Licensed under {code} 4.0", f"{code} 4.0"),
            (f"Creative Commons {name} 4.0 International License", f"{name} 4.0"),
        )
    ),
)

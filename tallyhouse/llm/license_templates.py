"""Built-in template catalogue for license scans: standard notices and opening texts of common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered from least to most restrictive.
CATEGORIES = PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""


def _gnu_notices(name: str, short_name: str, version: str) -> list[str]:
    return [
        f"GNU {name} License, version {version}",
        f"GNU {name} License v{version}",
        f"under the {short_name}v{version}",
        f"under the {short_name}-{version}",
        f"""you can redistribute it and/or modify it under the terms of the GNU {name} License as published by the
        Free Software Foundation, either version {version} of the License""",
    ]


def _creative_commons_notices(short_name: str, name: str) -> list[str]:
    return [
        f"CC {short_name} 4.0",
        f"Creative Commons {name} 4.0",
        f"creativecommons.org/licenses/{short_name}/4.0",
    ]


# Maps each license (by SPDX identifier, where one exists) to its category and template texts.
LICENSES = {
    "CC0-1.0": (
        PUBLIC_DOMAIN,
        ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    ),
    "Unlicense": (
        PUBLIC_DOMAIN,
        ["This is free and unencumbered software released into the public domain."],
    ),
    "MIT": (
        PERMISSIVE,
        [
            "under the MIT License",
            "terms of the MIT License",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction, including
            without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
            copies of the Software, and to permit persons to whom the Software is furnished to do so""",
        ],
    ),
    "ISC": (
        PERMISSIVE,
        [
            """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
            is hereby granted, provided that the above copyright notice and this permission notice appear in all
            copies."""
        ],
    ),
    "BSD-2-Clause": (PERMISSIVE, ["BSD 2-Clause", _BSD_TEXT]),
    "BSD-3-Clause": (
        PERMISSIVE,
        [
            "BSD 3-Clause",
            f"""{_BSD_TEXT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
            endorse or promote products derived from this software without specific prior written permission.""",
        ],
    ),
    "Apache-2.0": (
        PERMISSIVE,
        [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            """you may not use this file except in compliance with the License. You may obtain a copy of the License
            at http://www.apache.org/licenses/LICENSE-2.0""",
        ],
    ),
    "CC-BY-4.0": (PERMISSIVE, _creative_commons_notices("BY", "Attribution")),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    ),
    "MPL-2.0": (
        COPYLEFT,
        ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    ),
    "LGPL-2.1": (COPYLEFT, _gnu_notices("Lesser General Public", "LGPL", "2.1")),
    "LGPL-3.0": (COPYLEFT, _gnu_notices("Lesser General Public", "LGPL", "3")),
    "GPL-2.0": (COPYLEFT, _gnu_notices("General Public", "GPL", "2")),
    "GPL-3.0": (COPYLEFT, _gnu_notices("General Public", "GPL", "3")),
    "AGPL-3.0": (COPYLEFT, _gnu_notices("Affero General Public", "AGPL", "3")),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        _creative_commons_notices("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-NC-ND-4.0": (
        RESTRICTED,
        _creative_commons_notices(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    "All-Rights-Reserved": (
        PROPRIETARY,
        [
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ],
    ),
}


def load_license_templates(spark: SparkSession) -> DataFrame:
    """Return `license`, `category` and `text`, with one row per template text and one per SPDX tag."""
    rows = [
        F.struct(
            F.lit(name).alias("license"),
            F.lit(category).alias("category"),
            F.lit(text).alias("text"),
        )
        for name, (category, texts) in LICENSES.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(rows)))

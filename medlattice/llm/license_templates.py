"""Name and text templates for common licences, keyed by SPDX identifier. Matching ignores case and punctuation."""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""


def _gnu_templates(name: str, version: str) -> list[str]:
    return [
        f"GNU {name} Public License, version {version}",
        f"""you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by
        the Free Software Foundation, either version {version} of the License""",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [f"CC {code} 4.0", f"Creative Commons {name} 4.0"]


TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", _BSD_TERMS],
    "BSD-3-Clause": ["BSD 3-Clause License", _BSD_TERMS + _BSD_NO_ENDORSEMENT],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL-2.0": _gnu_templates("General", "2"),
    "GPL-3.0": _gnu_templates("General", "3"),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3"),
    "AGPL-3.0": _gnu_templates("Affero General", "3"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

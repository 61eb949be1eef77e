"""Sentences by which a licence's own text or notice is known, also where its name isn't given.

Sentences are lower-case words with single spaces. They begin at a word that is rare elsewhere, not always
at their first. What several licences share has the label of the family: ``gnu``, or ``cc`` with the
restriction.
"""

SENTENCES = {
    "mit": (
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "merge publish distribute sublicense and or sell copies",
        "permission notice shall be included in all copies or substantial portions of the software",
        "permission notice including the next paragraph shall be included in all copies or substantial portions of the software",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "permission to use copy modify and distribute this software for any purpose with or without fee",
    ),
    "hpnd": (
        "permission to use copy modify and distribute this software and its documentation for any purpose",
        "permission to use copy modify distribute and sell this software and its documentation for any purpose",
    ),
    "postgresql": ("written agreement is hereby granted provided that the above copyright notice",),
    "bsd": (
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
        "endorse or promote products derived from this software without specific prior written permission",
        "advertising materials mentioning features or use of this software must display the following acknowledgement",
    ),
    "apache": (
        "compliance with the license you may obtain a copy of the license at",
        "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
        "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
        "perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this section patent license",
        "recipients of the work or derivative works a copy of this license",
    ),
    "gnu": (
        "verbatim copies of this license document but changing it is not allowed",
        "verbatim copies of the program s source code as you receive it",
        "designed to take away your freedom to share and change",
        "copyleft license for software and other kinds of works",
    ),
    "gpl": ("incorporating your program into proprietary programs", "linking proprietary applications with the library"),
    "lgpl": (
        "verbatim copies of the library s complete source code as you receive it",
        "taken together effectively do not restrict modification of the portions of the library",
    ),
    "agpl": (
        "interacting with it remotely through a computer network",
        "copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community",
    ),
    "gfdl": (
        "invariant sections no front cover texts and no back cover texts",
        "manual textbook or other functional and useful document free in the sense of freedom",
    ),
    "mpl": (
        "larger work under terms of your choice provided that you also comply with the requirements of this license",
        "larger work by combining covered code with other code not governed by the terms of this license",
    ),
    "cddl": ("larger work by combining covered software with other code not governed by the terms of this license",),
    "epl": ("eclipse foundation is the initial agreement steward",),
    "eupl": ("original work is provided under the terms of this licence when the licensor",),
    "zlib": (
        "altered source versions must be plainly marked as such",
        "origin of this software must not be misrepresented",
        "commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    ),
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
        "machine executable object code generated by a source language processor",
    ),
    "ofl": (
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
        "font software nor any of its individual components",
        "font software may use the reserved font name",
    ),
    "artistic": (
        "semblance of artistic control over the development of the package",
        "establishes the terms under which a given free software package may be copied",
    ),
    "psf": ("nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly",),
    "unlicense": (
        "unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    "cc0": (
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
        "waiving all of his or her rights to the work worldwide under copyright law",
    ),
    "cc": (
        "appropriate credit provide a link to the license and indicate if changes were made",
        "royalty free non sublicensable non exclusive irrevocable license to exercise the licensed rights",
        "creative commons public license",
    ),
    "cc-sa": ("remix transform or build upon the material you must distribute your contributions under the same license",),
    "cc-nd": ("remix transform or build upon the material you may not distribute the modified material",),
    "cc-nc": ("reproduce and share the licensed material in whole or in part for noncommercial purposes only",),
}

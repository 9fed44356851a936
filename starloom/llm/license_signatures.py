"""Licence detection signatures, in priority order.

Each line has a label, a keyword and a regex pattern. Patterns match whole words in the normalised
text, where punctuation is replaced by spaces: "GPL-2.0" becomes "gpl 2 0". An underscore matches
any single word. The keyword appears in every match, so it is used to prefilter texts before the
regex runs. If two matches overlap and neither contains the other, the earlier line takes priority.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A text pattern that identifies a licence, with its confidence score."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    is_base: bool = False


# Regex fragments substituted for the `{name}` placeholders in the patterns below.
_PHRASES = {
    "tag": "spdx license identifier",
    "under": "(licen[sc]ed|released|distributed|published|provided|available) under "
    "(the terms (and conditions )?of )?(the |an? )?",
    "license": "licen[sc]e",
    "v": "(version |ver |v ?)?",
    "cc": "creativecommons org",
    "osi": "opensource org licenses?",
    "fsf": "as published by the free software foundation (either )?version",
    "nc": "non ?commercial",
    "nd": "no ?deriv(s|atives|ative works)",
    "sa": "share ?alike",
}

_TAGS = """
0bsd spdx {tag} 0bsd
afl-3.0 spdx {tag} afl 3 0
agpl-3.0 spdx {tag} agpl 3 0( only| or later)?
apache-1.1 spdx {tag} apache 1 1
apache-2.0 spdx {tag} apache 2 0
artistic-2.0 spdx {tag} artistic 2 0
bsd-2-clause spdx {tag} bsd 2 clause
bsd-3-clause spdx {tag} bsd 3 clause
bsd-4-clause spdx {tag} bsd 4 clause
boost spdx {tag} bsl 1 0
business-source spdx {tag} busl 1 1
cc-by spdx {tag} cc by [1-4] [05]
cc-by-sa spdx {tag} cc by sa [1-4] [05]
cc-by-nc spdx {tag} cc by nc [1-4] [05]
cc0 spdx {tag} cc0 1 0
cddl spdx {tag} cddl 1 [01]
epl-1.0 spdx {tag} epl 1 0
epl-2.0 spdx {tag} epl 2 0
eupl spdx {tag} eupl 1 [012]
gfdl spdx {tag} gfdl 1 [123]( only| or later)?
gpl-2.0 spdx {tag} gpl 2 0( only| or later)?
gpl-3.0 spdx {tag} gpl 3 0( only| or later)?
isc spdx {tag} isc
lgpl-2.0 spdx {tag} lgpl 2 0( only| or later)?
lgpl-2.1 spdx {tag} lgpl 2 1( only| or later)?
lgpl-3.0 spdx {tag} lgpl 3 0( only| or later)?
mit spdx {tag} mit
mit-0 spdx {tag} mit 0
mpl-1.1 spdx {tag} mpl 1 1
mpl-2.0 spdx {tag} mpl 2 0
ms-pl spdx {tag} ms pl
ofl spdx {tag} ofl 1 [01]
postgresql spdx {tag} postgresql
unlicense spdx {tag} unlicense
upl spdx {tag} upl 1 0
zlib spdx {tag} zlib
"""

_URLS = """
agpl-3.0 gnu gnu org licenses agpl( 3 0)?
apache-2.0 apache apache org licenses license 2 0
boost boost boost org license 1 0
bsd-2-clause opensource {osi} bsd 2 clause
bsd-3-clause opensource {osi} bsd 3 clause
cc-by creativecommons {cc} licenses by [1-4] [05]
cc-by-nc creativecommons {cc} licenses by nc [1-4] [05]
cc-by-nc-nd creativecommons {cc} licenses by nc nd [1-4] [05]
cc-by-nc-sa creativecommons {cc} licenses by nc sa [1-4] [05]
cc-by-nd creativecommons {cc} licenses by nd [1-4] [05]
cc-by-sa creativecommons {cc} licenses by sa [1-4] [05]
cc0 creativecommons {cc} publicdomain zero 1 0
epl-1.0 eclipse eclipse org legal epl v10
epl-2.0 eclipse eclipse org legal epl (2 0|v20)
gfdl gnu gnu org (licenses|copyleft) fdl
gpl-2.0 gnu gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 gnu gnu org licenses gpl 3 0
isc opensource {osi} isc
lgpl-2.1 gnu gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 gnu gnu org licenses lgpl 3 0
mit opensource {osi} mit( license)?
mpl-2.0 mozilla mozilla org (en us )?mpl 2 0
odbl opendatacommons opendatacommons org licenses odbl
ofl sil scripts sil org ofl
public-domain creativecommons {cc} publicdomain mark 1 0
unlicense unlicense unlicense org
"""

_WORDINGS = """
agpl-3.0 affero gnu affero general public {license} {fsf} 3
agpl-3.0 remotely users interacting with it remotely through a computer network
apache-2.0 apache licensed to the apache software foundation (asf )?under one or more contributor
apache-2.0 reproduction terms and conditions for use reproduction and distribution
artistic-1.0 artistic maintains some semblance of artistic control
beerware beer you can buy me a beer in return
boost obtaining to any person or organization obtaining a copy of the software
bsd redistribution redistribution and use in source and binary forms
bsd redistributions redistributions of source code must retain the (above )?copyright notice
bsd-3-clause endorse neither the name of( _){{1,12}} may be used to endorse or promote products
bsd-4-clause advertising all advertising materials mentioning features or use of this software
cc0 waived has waived all copyright and related or neighbou?ring rights
cecill cecill governed by the cecill( [bc])? {license} under french law
gfdl invariant with no invariant sections no front cover texts
gpl-2.0 foundation gnu general public {license} {fsf} 2
gpl-3.0 foundation gnu general public {license} {fsf} 3
isc hereby distribute this software for any purpose with or without fee is hereby granted
json evil the software shall be used for good not evil
lgpl-2.0 foundation gnu library general public {license} {fsf} 2
lgpl-2.1 lesser gnu lesser general public {license} {fsf} 2 1
lgpl-3.0 lesser gnu lesser general public {license} {fsf} 3
mit hereby permission is hereby granted free of charge to any person obtaining a copy of this
mit substantial shall be included in all copies or substantial portions of the software
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
ncsa restriction to deal with the software without restriction
ofl font obtaining a copy of the font software
openssl openssl developed by the openssl project for use in the openssl toolkit
postgresql hereby without fee and without a written agreement is hereby granted
unlicense unencumbered free and unencumbered software released into the public domain
zlib misrepresented the origin of this software must not be misrepresented
"""

_EXACT_GRANTS = """
agpl-3.0 affero {under}(gnu )?affero general public {license} {v}3( 0)?
apache-2.0 apache {under}apache (software )?{license} {v}2( 0)?
apache-2.0 apache {under}apache {v}2( 0)?( {license})?
bsd-2-clause bsd {under}(bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( {license})?
bsd-3-clause bsd {under}(bsd (3|three) clause|(3|three) clause bsd|new bsd)( {license})?
cc-by cc {under}cc by [1-4] [05]
cc-by-nc cc {under}cc by nc( [1-4] [05])?
cc-by-nc-nd cc {under}cc by nc nd( [1-4] [05])?
cc-by-nc-sa cc {under}cc by nc sa( [1-4] [05])?
cc-by-nd cc {under}cc by nd( [1-4] [05])?
cc-by-sa cc {under}cc by sa( [1-4] [05])?
cc0 cc0 {under}cc0( 1 0)?
epl-2.0 eclipse {under}eclipse public {license} {v}2( 0)?
gpl-2.0 general {under}(gnu )?general public {license} (gpl )?{v}2( 0)?
gpl-2.0 gpl {under}(gnu )?gpl {v}2( 0)?
gpl-3.0 general {under}(gnu )?general public {license} (gpl )?{v}3( 0)?
gpl-3.0 gpl {under}(gnu )?gpl {v}3( 0)?
isc isc {under}isc( {license})?
lgpl-2.1 lesser {under}(gnu )?lesser general public {license} {v}2 1
lgpl-3.0 lesser {under}(gnu )?lesser general public {license} {v}3( 0)?
mit mit {under}mit( style)?( {license})?
mpl-2.0 mozilla {under}mozilla public {license} {v}2( 0)?
mpl-2.0 mozilla subject to the terms of the mozilla public {license} {v}2 0
unlicense unlicense {under}unlicense
"""

_EXACT_NAMES = """
afl-3.0 academic academic free {license} {v}3( 0)?
agpl-3.0 affero (gnu )?affero general public {license} {v}3( 0)?
agpl-3.0 agpl agpl {v}3( 0)?
agpl-3.0 agplv3 agplv3
apache-1.1 apache apache (software )?{license} {v}1 1
apache-2.0 apache apache (software )?{license} {v}2( 0)?
apache-2.0 apache apache {v}2( 0)? {license}d?
artistic-2.0 artistic artistic {license} {v}2( 0)?
bsd-2-clause bsd (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( {license})?
bsd-2-clause freebsd freebsd {license}
bsd-3-clause bsd (bsd (3|three) clause|(3|three) clause bsd)( {license})?
bsd-3-clause bsd (new|modified|revised) bsd {license}
bsd-4-clause bsd (bsd (4|four) clause|(4|four) clause bsd|original bsd {license})
0bsd bsd (bsd zero clause|zero clause bsd)( {license})?
cc-by commons creative commons attribution( [1-4] [05])?
cc-by cc cc by [1-4] [05]
cc-by namensnennung creative commons namensnennung
cc-by-nc commons creative commons attribution {nc}
cc-by-nc cc cc by nc( [1-4] [05])?
cc-by-nc-nd attribution (creative commons )?attribution {nc} {nd}
cc-by-nc-nd cc cc by nc nd( [1-4] [05])?
cc-by-nc-sa attribution (creative commons )?attribution {nc} {sa}
cc-by-nc-sa cc cc by nc sa( [1-4] [05])?
cc-by-nd attribution (creative commons )?attribution {nd}
cc-by-nd cc cc by nd( [1-4] [05])?
cc-by-sa attribution (creative commons )?attribution {sa}
cc-by-sa cc cc by sa( [1-4] [05])?
cc-by-sa weitergabe (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa partage (creative commons )?attribution partage dans les mêmes conditions
cc-by-sa atribución (creative commons )?atribución compartir ?igual
cc0 cc0 cc0 1 0( universal)?( public domain dedication)?
cc0 commons creative commons (zero|cc0)
epl-1.0 eclipse eclipse public {license} {v}1( 0)?
epl-2.0 eclipse eclipse public {license} {v}2( 0)?
gpl-2.0 general (gnu )?general public {license} (gpl )?{v}2( 0)?
gpl-2.0 gnu version 2 of the gnu general public {license}
gpl-2.0 gpl (gnu )?gpl {v}2( 0)?
gpl-2.0 gplv2 gplv2
gpl-3.0 general (gnu )?general public {license} (gpl )?{v}3( 0)?
gpl-3.0 gnu version 3 of the gnu general public {license}
gpl-3.0 gpl (gnu )?gpl {v}3( 0)?
gpl-3.0 gplv3 gplv3
lgpl-2.0 library (gnu )?library general public {license} {v}2( 0)?
lgpl-2.1 lesser (gnu )?lesser general public {license} {v}2( 1)?
lgpl-2.1 lgpl lgpl {v}2 1
lgpl-2.1 lgplv2 lgplv2 1
lgpl-3.0 lesser (gnu )?lesser general public {license} {v}3( 0)?
lgpl-3.0 lgpl lgpl {v}3( 0)?
lgpl-3.0 lgplv3 lgplv3
mit-0 attribution mit no attribution( {license})?
mpl-1.1 mozilla mozilla public {license} {v}1 1
mpl-2.0 mozilla mozilla public {license} {v}2( 0)?
mpl-2.0 mpl mpl {v}2( 0)?
"""

_GRANTS = """
agpl affero {under}(gnu )?affero general public {license}
apache apache {under}apache (software )?{license}
bsd bsd {under}bsd( style)?( {license})?
creative-commons commons {under}creative commons( {license})?
gfdl documentation {under}gnu free documentation {license}
gpl general {under}(gnu )?general public {license}
gpl gpl {under}(gnu )?gpl
lgpl lesser {under}(gnu )?lesser general public {license}
mpl mozilla {under}mozilla public {license}
proprietary confidential (proprietary and confidential|confidential and proprietary)
proprietary prohibited unauthori[sz]ed (copying|reproduction|distribution)( _){{1,9}} prohibited
proprietary reproduced no part of this _ may be reproduced
public-domain domain (released|placed|dedicated) (in|into|to) the public domain
"""

_NAMES = """
afl academic academic free {license}
agpl affero (gnu )?affero (general public {license}|gpl)
all-rights-reserved reserved all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved réservés tous droits réservés
all-rights-reserved reservados todos (los derechos|os direitos) reservados
all-rights-reserved riservati tutti i diritti (sono )?riservati
apache apache (apache (software {license}|licence|lizenz)|licenc(e|ia) apache)
apsl apple apple public source {license}
artistic artistic (perl|clarified) artistic {license}
blue-oak oak blue oak model {license}
boost boost boost software {license}
bsd bsd (bsd (style )?({license}d?|lizenz)|licenc(e|ia) bsd)
business-source business business source {license}
cddl distribution common development and distribution {license}
cdla agreement community data {license} agreement
cecill cecill (cecill( [bc])? {license}|licence cecill)
commons-clause commons commons clause {license} condition
cpl common common public {license}
creative-commons commons (creative commons ({license}s?|lizenz)|licenc(e|ia) creative commons)
ecl educational educational community {license}
elastic elastic elastic {license}
epl eclipse eclipse public {license}
eupl european european union public {license}
gfdl documentation (gnu )?free documentation {license}
gpl licence (general public licence|licence publique générale)
gpl licencia licencia pública general
isc isc isc {license}
lgpl lesser (gnu )?lesser (general public {license}|gpl)
lgpl library (gnu )?library general public {license}
lppl latex latex project public {license}
mit mit (mit (licence|licen[sc]ed)|licenc(e|ia) mit|unter der mit lizenz)
mit expat expat {license}
mpl mozilla mozilla public {license}
ms-pl microsoft microsoft public {license}
ms-rl reciprocal microsoft reciprocal {license}
mulan mulan mulan (permissive software {license}|psl)
ncsa ncsa (university of illinois )?ncsa open source {license}
odbl database open database {license}
odc-by commons open data commons attribution {license}
ofl font (sil )?open font {license}
ogl government open government {license}
openssl openssl openssl {license}
osl software open software {license}
pddl dedication public domain dedication (and )?{license}
php php php {license}
polyform polyform polyform (noncommercial|shield|perimeter|strict|small business) {license}
postgresql postgresql postgresql {license}
psf python python software foundation {license}
sspl server server side public {license}
upl permissive universal permissive {license}
w3c w3c w3c (software|document)( _){{0,4}} {license}
zlib zlib zlib( libpng)? {license}
zpl zope zope public {license}
"""

# These are always reported, even when nested inside another signature's match.
_BASE_NAMES = """
apache apache apache license
gpl license general public license
mit license mit license
"""

_ABBREVIATIONS = """
agpl agpl agpl
cc0 cc0 cc0
cddl cddl cddl
eupl eupl eupl
gfdl gfdl gfdl
gpl gpl (gnu )?gpl
lgpl lgpl lgpl
odbl odbl odbl
sspl sspl sspl
wtfpl wtfpl wtfpl
"""


def _parse_signatures(
    table: str, confidence: float, is_base: bool = False
) -> list[Signature]:
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Signature(label, keyword, pattern.format(**_PHRASES), confidence, is_base)
        for label, keyword, pattern in lines
    ]


SIGNATURES = (
    *_parse_signatures(_TAGS, 1.0),
    *_parse_signatures(_URLS, 0.95),
    *_parse_signatures(_WORDINGS, 0.95),
    *_parse_signatures(_EXACT_GRANTS, 0.9),
    *_parse_signatures(_EXACT_NAMES, 0.8),
    *_parse_signatures(_GRANTS, 0.8),
    *_parse_signatures(_NAMES, 0.6),
    *_parse_signatures(_BASE_NAMES, 0.6, is_base=True),
    *_parse_signatures(_ABBREVIATIONS, 0.3),
)

"""License detection rules, in descending order of priority.

Each line has a label, a keyword and a regular expression. The expression is matched against whole
lowercase words joined by single spaces, so "GPL-2.0" is normalized to "gpl 2 0". Every match must
contain the keyword as a word and have at most ``MAX_RULE_WORDS`` words.
"""

from typing import NamedTuple

MAX_RULE_WORDS = 48


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def _parse_rules(confidence: float, table: str) -> list[Rule]:
    """Parse a rule table, expanding ``<v>`` (optional version prefix) and ``<l>`` ("license")."""
    expanded = table.replace("<v>", "(version |ver |v ?)?").replace("<l>", "licen[cs]e")
    return [
        Rule(*line.split(None, 2), confidence) for line in expanded.strip().splitlines()
    ]


# SPDX identifiers and license URLs.
SPDX_TAG_RULES = _parse_rules(
    1.0,
    """
agpl-3.0       spdx  spdx license identifier agpl 3 0( only| or later)?
lgpl-3.0       spdx  spdx license identifier lgpl 3 0( only| or later)?
lgpl-2.1       spdx  spdx license identifier lgpl 2 1( only| or later)?
gpl-3.0        spdx  spdx license identifier gpl 3 0( only| or later)?
gpl-2.0        spdx  spdx license identifier gpl 2 0( only| or later)?
apache-2.0     spdx  spdx license identifier apache 2 0
mit-0          spdx  spdx license identifier mit 0
mit            spdx  spdx license identifier mit
bsd-2-clause   spdx  spdx license identifier bsd 2 clause
bsd-3-clause   spdx  spdx license identifier bsd 3 clause
isc            spdx  spdx license identifier isc
mpl-2.0        spdx  spdx license identifier mpl 2 0
zlib           spdx  spdx license identifier zlib
bsl-1.0        spdx  spdx license identifier bsl 1 0
postgresql     spdx  spdx license identifier postgresql
python         spdx  spdx license identifier (psf|python) 2 0
cc-by-nc-nd    creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
apache-2.0     apache           apache org licenses license 2 0
agpl           gnu              gnu org licenses agpl
lgpl           gnu              gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)
gpl            gnu              gnu org (licenses|copyleft)( old licenses)? gpl
gfdl           gnu              gnu org (licenses|copyleft) fdl
mit            opensource       opensource org licenses? mit
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
isc            opensource       opensource org licenses? isc
mpl-2.0        mozilla          mozilla org( en us)? mpl 2 0
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (2 0|v20)
bsl-1.0        boost            boost org license 1 0 txt
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
ofl            sil              scripts sil org ofl
""",
)

# License names with a version or variant.
VERSION_RULES = _parse_rules(
    0.95,
    """
agpl-3.0       affero     (gnu )?affero (general public <l>|gpl) <v>3( 0)?
agpl-3.0       agpl       (gnu )?agpl <v>3( 0)?
agpl-3.0       agplv3     (gnu )?agplv3
lgpl-3.0       lesser     (gnu )?lesser (general public <l>|gpl) <v>3( 0)?
lgpl-3.0       lgpl       (gnu )?lgpl <v>3( 0)?
lgpl-3.0       lgplv3     (gnu )?lgplv3
lgpl-2.1       lesser     (gnu )?lesser (general public <l>|gpl) <v>2 1
lgpl-2.1       lgpl       (gnu )?lgpl <v>2 1
lgpl-2.1       lgplv2     (gnu )?lgplv2 1
lgpl-2.0       library    (gnu )?library general public <l> <v>2( 0)?
gpl-3.0        gnu        gnu general public <l>( gpl)? <v>3( 0)?
gpl-3.0        gnu        gnu general public <l> as published by( [a-z]+){4,5} version 3
gpl-3.0        gpl        (gnu )?gpl <v>3( 0)?
gpl-3.0        gplv3      (gnu )?gplv3
gpl-2.0        gnu        gnu general public <l>( gpl)? <v>2( 0)?
gpl-2.0        gnu        gnu general public <l> as published by( [a-z]+){4,5} version 2
gpl-2.0        gpl        (gnu )?gpl <v>2( 0)?
gpl-2.0        gplv2      (gnu )?gplv2
gpl-1.0        gnu        gnu general public <l> version 1
gfdl-1.3       gnu        gnu free documentation <l> <v>1 3
gfdl-1.2       gnu        gnu free documentation <l> <v>1 2
apache-2.0     apache     apache (software )?<l> <v>2( 0)?
apache-2.0     apache     apache <v>2( 0)? <l>d?
apache-1.1     apache     apache (software )?<l> <v>1 1
mit-0          mit        mit (no attribution|0 <l>)
bsd-2-clause   bsd        (bsd (2|two) clause|(2|two) clause bsd)( <l>)?
bsd-2-clause   simplified simplified bsd <l>
bsd-2-clause   freebsd    freebsd <l>
bsd-3-clause   bsd        (bsd (3|three) clause|(3|three) clause bsd)( <l>)?
bsd-3-clause   bsd        (new|modified|revised) bsd <l>
bsd-4-clause   bsd        (bsd (4|four) clause|(4|four) clause bsd)( <l>)?
bsd-4-clause   bsd        (original|old) bsd <l>
0bsd           bsd        (bsd (0|zero) clause|(0|zero) clause bsd)( <l>)?
0bsd           0bsd       0bsd
mpl-2.0        mozilla    mozilla public <l> <v>2( 0)?
mpl-2.0        mpl        mpl <v>2 0
mpl-1.1        mozilla    mozilla public <l> <v>1 1
mpl-1.1        mpl        mpl <v>1 1
epl-2.0        eclipse    eclipse public <l> <v>2( 0)?
epl-2.0        epl        epl <v>2 0 <l>
epl-1.0        eclipse    eclipse public <l> <v>1( 0)?
epl-1.0        epl        epl <v>1 0 <l>
cddl-1.0       cddl       cddl <v>1 0
cddl-1.1       cddl       cddl <v>1 1
eupl-1.2       eupl       eupl <v>1 2
eupl-1.1       eupl       eupl <v>1 1
artistic-2.0   artistic   artistic <l> <v>2( 0)?
artistic-1.0   artistic   artistic <l> <v>1 0
bsl-1.0        boost      boost software <l>( <v>1 0)?
cecill-b       cecill     cecill b
cecill-c       cecill     cecill c
cc-by-nc-nd    cc         cc by (nc nd|nd nc)
cc-by-nc-sa    cc         cc by nc sa
cc-by-nc       cc         cc by nc
cc-by-nd       cc         cc by nd
cc-by-sa       cc         cc by sa
cc-by          cc         cc by [1-4] [05]
cc-by-nc-nd    attribution (creative commons )?attribution non ?commercial no ?deriv(s|atives?)
cc-by-nc-sa    attribution (creative commons )?attribution non ?commercial share ?alike
cc-by-nc       attribution (creative commons )?attribution non ?commercial
cc-by-nd       attribution (creative commons )?attribution no ?deriv(s|atives?)
cc-by-sa       attribution (creative commons )?attribution share ?alike
cc-by          attribution creative commons attribution
cc-by          attribution attribution [2-4] [05] (international|unported|generic)
cc-by-nc       namensnennung  (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd       namensnennung  (creative commons )?namensnennung keine ?bearbeitung(en)?
cc-by-sa       namensnennung  (creative commons )?namensnennung weitergabe unter gleichen
cc-by          namensnennung  creative commons namensnennung
cc-by-nc       commerciale    (creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd       modification   (creative commons )?attribution pas de modification
cc-by-sa       partage        (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc       atribución     (creative commons )?atribución no ?comercial
cc-by-nd       atribución     (creative commons )?atribución sin ?derivadas
cc-by-sa       atribución     (creative commons )?atribución compartir ?igual
cc-by          creative       creative commons (atribución|reconocimiento)
cc0            cc0            cc0( 1 0)?( universal)?
cc0            zero           (cc|creative commons) zero
""",
)

# Excerpts from license texts and their standard notices.
LICENSE_TEXT_RULES = _parse_rules(
    0.9,
    """
mit            hereby          permission is hereby granted free of charge to any person obtaining
mit            substantial     shall be included in all copies or substantial portions of the
bsl-1.0        hereby          hereby granted free of charge to any person or organization
ofl            font            obtaining a copy of the font software
ofl            font            may use the reserved font name
isc            hereby          this software for any purpose with or without fee is hereby granted
hpnd           hereby          its documentation for any purpose and without fee is hereby granted
postgresql     hereby          without fee and without a written agreement is hereby granted
bsd            redistribution  redistribution and use in source and binary forms with or without
bsd-3-clause   endorse         may be used to endorse or promote products derived from this
bsd-4-clause   advertising     all advertising materials mentioning features or use of this
zlib           misrepresented  the origin of this software must not be misrepresented
zlib           plainly         altered source versions must be plainly marked as such
apache-2.0     apache          licensed to the apache software foundation( asf)? under one or more
apache-2.0     reproduction    terms and conditions for use reproduction and distribution
gpl            redistribute    redistribute it and or modify it under the terms of the gnu general
gpl            copyleft        a free copyleft <l> for software and other kinds of works
agpl           cooperation     ensure cooperation with the community in the case of network server
lgpl           designated      applies to some specially designated software packages
gfdl           invariant       with no invariant sections( with)? no front cover texts
mpl-2.0        mpl             if a copy of the mpl was not distributed with this file
epl            accompanying    program and the accompanying materials are made available under
cddl           cddl            include this cddl header in each file
unlicense      unencumbered    free and unencumbered software released into the public domain
cc0            waived          has waived all copyright and related or neighbou?ring rights
artistic       semblance       maintains some semblance of artistic control
beerware       beer            you can buy me a beer in return
json           evil            the software shall be used for good not evil
fsf-permissive royalty         are permitted in any medium without royalty provided the copyright
blessing       blessing        in place of a legal notice here is a blessing
openssl        openssl         includes software developed by the openssl project
php            php             this product includes php software freely available
commons-clause sell            does not grant to you the right to sell the software
ogl            sector          contains public sector information licensed under
""",
)

# License names without a version.
NAME_RULES = _parse_rules(
    0.75,
    """
agpl           affero       (gnu )?affero (gnu )?(general public <l>|gpl)
agpl           agpl         (gnu )?agpl
lgpl           lesser       (gnu )?lesser (gnu )?(general public <l>|gpl)
lgpl           library      (gnu )?library general public <l>
lgpl           lgpl         (gnu )?lgpl
gpl            gpl          gnu gpl|gpl <l>d?
gpl            gnu          gnu (public <l>|general public licence)
gpl            gnu          licence publique générale gnu
gpl            gnu          licencia pública general (de )?gnu
gfdl           gnu          gnu (free documentation <l>|fdl)
gfdl           gfdl         gfdl
apache         apache       apache (software <l>|licence|licensed|lizenz)
mit            mit          mit (licence|licensed|style <l>)
mit            expat        expat <l>
x11            x11          (mit )?x11 <l>
bsd            bsd          bsd (style )?<l>d?
isc            isc          isc <l>
mpl            mozilla      mozilla public <l>
npl            netscape     netscape public <l>
epl            eclipse      eclipse public <l>
edl            eclipse      eclipse distribution <l>
cpl            common       common public <l>
cpal           attribution  common public attribution <l>
cddl           distribution common development and distribution <l>
eupl           european     european union public <l>
cecill         cecill       cecill
ipl            ibm          ibm public <l>
ms-pl          microsoft    microsoft public <l>
ms-rl          microsoft    microsoft reciprocal <l>
apsl           apple        apple public source <l>
afl            academic     academic free <l>
osl            software     open software <l> <v>[1-3] [01]
ecl            educational  educational community <l>
upl            permissive   universal permissive <l>
ncsa           ncsa         ncsa open source <l>
nasa           nasa         nasa open source agreement
python         python       python software foundation <l>
php            php          php <l>
ruby           ruby         ruby <l>
artistic       perl         under the same terms as perl itself
postgresql     postgresql   postgresql <l>
openssl        openssl      openssl <l>
openldap       openldap     openldap public <l>
zlib           zlib         zlib (libpng )?<l>
zpl            zope         zope public <l>
sleepycat      sleepycat    sleepycat (public )?<l>
vim            vim          vim <l>
lppl           latex        latex project public <l>
ofl            font         (sil )?open font <l>
w3c            w3c          w3c (software|document)( and document| notice and)? <l>
unicode        unicode      unicode (inc )?<l>
mulan          mulan        mulan (permissive software <l>|psl)
blueoak        oak          blue oak model <l>
wtfpl          wtfpl        wtfpl
unlicense      unlicense    the unlicense|unlicense org
beerware       beer         beer ware <l>
odbl           database     open database <l>
odbl           odbl         odbl
odc-by         commons      open data commons attribution <l>
pddl           dedication   public domain dedication and <l>
cdla           community    community data <l> agreement
ogl            government   open government <l>
etalab         ouverte      licence ouverte
dl-de          datenlizenz  datenlizenz deutschland
free-art       art          free art <l>|licence art libre
opl            publication  open publication <l>
sspl           server       server side public <l>
busl           business     business source <l>
elastic        elastic      elastic <l>
polyform       polyform     polyform (noncommercial|shield|strict|small business|free trial)
commons-clause commons      commons clause
hippocratic    hippocratic  hippocratic <l>
openrail       openrail     openrail
openrail       rail         open rail(( m)? <l>| m)
cc             commons      creative commons (public )?(<l>|lizenz)
""",
)

# Generic license phrases. Every occurrence is reported as a mention, even if another rule overlaps.
PHRASE_RULES = _parse_rules(
    0.7,
    """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     mit     mit license
""",
)

# Statements that waive or reserve rights without naming a license.
STATEMENT_RULES = _parse_rules(
    0.5,
    """
public-domain        domain        (released|placed|dedicated) (in|into|to) the public domain
public-domain        domain        this (work|file|code|software|text) is in the public domain
public-domain        gemeinfrei    ist gemeinfrei
public-domain        copyright     no known copyright restrictions
public-domain        reserved      no rights reserved
some-rights-reserved reserved      some rights reserved
all-rights-reserved  reserved      all rights (are )?reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  droits        tous droits r[eéÉ]serv[eéÉ]s
all-rights-reserved  derechos      todos los derechos reservados
all-rights-reserved  direitos      todos os direitos reservados
all-rights-reserved  diritti       tutti i diritti (sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
proprietary          proprietary   proprietary and confidential|confidential and proprietary
proprietary          prohibited    unauthori[sz]ed copying( [a-z]+){0,8} prohibited
proprietary          reproduced    no part of this [a-z]+ may be reproduced
proprietary          rewritten     may not be published broadcast rewritten or redistributed
proprietary          agreement     end user <l> agreement
non-commercial       only          for (personal )?(and )?non ?commercial (use|purposes) only
research-only        research      for (academic )?research (use|purposes) only
no-text-mining       mining        text and data mining (is prohibited|rights (are )?reserved)
no-model-training    train         not be used to train (ai|machine learning|language) models
""",
)

RULES = [
    *SPDX_TAG_RULES,
    *VERSION_RULES,
    *LICENSE_TEXT_RULES,
    *NAME_RULES,
    *PHRASE_RULES,
    *STATEMENT_RULES,
]

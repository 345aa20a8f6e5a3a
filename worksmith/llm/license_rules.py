"""License signatures: what texts call each license, and how sure each form of statement is.

All patterns apply to the words of a text in lower case, separated by single
spaces, so "Apache License, Version 2.0" reads ``apache license version 2 0``.
"""

from __future__ import annotations

# How sure a form of statement is; a surer detection suppresses the others inside it.
MENTION, NAME, NOTICE, IDENTIFIER = 1, 2, 3, 4

# Phrases that count by themselves: (label, phrase).
BASE_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# One license a line: label, a word that every match holds, the pattern of its name.
NAMES = r"""
0bsd             | bsd        | (?:zero clause|0 clause) bsd(?: license)?
afl-1.2          | academic   | academic free license (?:version |v )?1 2
afl-2.1          | academic   | academic free license (?:version |v )?2 1
afl-3.0          | academic   | academic free license (?:version |v )?3 0
agpl-3.0         | affero     | (?:gnu )?affero general public license(?: version| v)? ?3?(?: 0)?
apache-1.0       | apache     | apache (?:software )?license (?:version |v )?1 0
apache-1.1       | apache     | apache (?:software )?license (?:version |v )?1 1
apache-2.0       | apache     | apache (?:software )?license (?:version |v )?2(?: 0)?
apsl-1.2         | apple      | apple public source license (?:version |v )?1 2
apsl-2.0         | apple      | apple public source license(?: version| v)?(?: 2 0)?
artistic-1.0     | artistic   | artistic license (?:version |v )?1(?: 0)?
artistic-2.0     | artistic   | artistic license (?:version |v )?2(?: 0)?
beerware         | beer       | beer ?ware license
bsl-1.0          | boost      | boost software license(?: version| v)?(?: 1 0)?
bsd-1-clause     | bsd        | (?:1|one) clause bsd license
bsd-2-clause     | bsd        | (?:(?:2|two) clause|simplified|freebsd) bsd license
bsd-3-clause     | bsd        | (?:(?:3|three) clause|new|modified|revised) bsd license
bsd-4-clause     | bsd        | (?:(?:4|four) clause|original|old) bsd license
bsd-protection   | bsd        | bsd protection license
busl-1.1         | business   | business source license(?: version| v)?(?: 1 1)?
cc0-1.0          | cc0        | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by-2.0        | cc         | cc by 2 0
cc-by-2.5        | cc         | cc by 2 5
cc-by-3.0        | cc         | cc by 3 0
cc-by-4.0        | cc         | cc by 4 0
cc-by-sa-2.0     | cc         | cc by sa 2 0
cc-by-sa-2.5     | cc         | cc by sa 2 5
cc-by-sa-3.0     | cc         | cc by sa 3 0
cc-by-sa-4.0     | cc         | cc by sa 4 0
cc-by-nd-3.0     | cc         | cc by nd 3 0
cc-by-nd-4.0     | cc         | cc by nd 4 0
cc-by-nc-2.0     | cc         | cc by nc 2 0
cc-by-nc-3.0     | cc         | cc by nc 3 0
cc-by-nc-4.0     | cc         | cc by nc 4 0
cc-by-nc-sa-3.0  | cc         | cc by nc sa 3 0
cc-by-nc-sa-4.0  | cc         | cc by nc sa 4 0
cc-by-nc-nd-3.0  | cc         | cc by nc nd 3 0
cc-by-nc-nd-4.0  | cc         | cc by nc nd 4 0
cc-by-4.0        | commons    | creative commons attribution (?:4 0(?: international)?(?: license)?|international license)
cc-by-sa-4.0     | commons    | creative commons attribution share ?alike(?: 4 0)?(?: international)?(?: license)?
cc-by-nd-4.0     | commons    | creative commons attribution no ?deriv(?:ative)?s?(?: 4 0)?(?: international)?(?: license)?
cc-by-nc-4.0     | commons    | creative commons attribution non ?commercial(?: 4 0)?(?: international)?(?: license)?
cc-by-nc-sa-4.0  | commons    | creative commons attribution non ?commercial share ?alike(?: 4 0)?(?: international)?(?: license)?
cc-by-nc-nd-4.0  | commons    | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: 4 0)?(?: international)?(?: license)?
cddl-1.0         | cddl       | cddl(?: version| v)?(?: 1 0)?
cddl-1.0         | common     | common development and distribution license(?: version| v)?(?: 1 0)?
cddl-1.1         | common     | common development and distribution license (?:version |v )?1 1
cecill-2.1       | cecill     | cecill(?: free software)? license(?: agreement)?(?: version| v)?(?: 2 1)?
cecill-b         | cecill     | cecill b(?: license)?
cecill-c         | cecill     | cecill c(?: license)?
cpal-1.0         | common     | common public attribution license(?: version| v)?(?: 1 0)?
cpl-1.0          | common     | common public license(?: version| v)?(?: 1 0)?
ecl-2.0          | educational| educational community license(?: version| v)?(?: 2 0)?
efl-2.0          | eiffel     | eiffel forum license(?: version| v)?(?: 2 0)?
elastic-2.0      | elastic    | elastic license(?: version| v)?(?: 2 0)?
epl-1.0          | eclipse    | eclipse public license (?:version |v )?1 0
epl-2.0          | eclipse    | eclipse public license(?: version| v)?(?: 2 0)?
eupl-1.1         | european   | european union public licen[cs]e (?:version |v )?1 1
eupl-1.2         | european   | european union public licen[cs]e(?: version| v)?(?: 1 2)?
fair             | fair       | fair license
gfdl-1.1         | free       | (?:gnu )?free documentation license (?:version |v )?1 1
gfdl-1.2         | free       | (?:gnu )?free documentation license (?:version |v )?1 2
gfdl-1.3         | free       | (?:gnu )?free documentation license(?: version| v)?(?: 1 3)?
gpl-1.0          | general    | (?:gnu )?general public license (?:version |v )?1(?: 0)?
gpl-2.0          | general    | (?:gnu )?general public license (?:version |v )?2(?: 0)?
gpl-3.0          | general    | (?:gnu )?general public license (?:version |v )?3(?: 0)?
gpl-2.0          | gpl        | (?:gnu )?gpl ?v? ?2(?: 0)?
gpl-3.0          | gpl        | (?:gnu )?gpl ?v? ?3(?: 0)?
agpl-3.0         | agpl       | agpl ?v? ?3(?: 0)?
lgpl-2.1         | lgpl       | lgpl ?v? ?2 1
lgpl-3.0         | lgpl       | lgpl ?v? ?3(?: 0)?
lgpl-2.0         | library    | (?:gnu )?library general public license(?: version| v)?(?: 2)?(?: 0)?
lgpl-2.1         | lesser     | (?:gnu )?lesser general public license (?:version |v )?2 1
lgpl-3.0         | lesser     | (?:gnu )?lesser general public license (?:version |v )?3(?: 0)?
hpnd             | historical | historical permission notice and disclaimer
ijg              | jpeg       | independent jpeg group license
ipl-1.0          | ibm        | ibm public license(?: version| v)?(?: 1 0)?
isc              | isc        | isc licen[cs]e
jsr-spec         | jcp        | jcp specification license
json             | json       | json license
latex-lppl-1.3c  | latex      | latex project public license(?: version| v)?(?: 1 3c?)?
libpng           | png        | (?:libpng|png reference library) license
lucent-1.02      | lucent     | lucent public license(?: version| v)?(?: 1 02)?
miros            | miros      | miros licen[cs]e
mit              | mit        | (?:the )?mit license
mit              | expat      | expat license
mit-0            | mit        | mit no attribution(?: license)?
mpl-1.0          | mozilla    | mozilla public license (?:version |v )?1 0
mpl-1.1          | mozilla    | mozilla public license (?:version |v )?1 1
mpl-2.0          | mozilla    | mozilla public license(?: version| v)?(?: 2 0)?
ms-pl            | microsoft  | microsoft public license
ms-rl            | microsoft  | microsoft reciprocal license
mulan-2.0        | mulan      | mulan (?:psl|permissive software license)(?: version| v)? ?2?
nasa-1.3         | nasa       | nasa open source agreement(?: version| v)?(?: 1 3)?
naumen           | naumen     | naumen public license
ncsa             | ncsa       | (?:university of illinois )?ncsa open source license
nokia            | nokia      | nokia open source license
nposl-3.0        | non        | non profit open software license(?: 3 0)?
odbl-1.0         | database   | open (?:data commons open )?database license(?: version| v)?(?: 1 0)?
odc-by-1.0       | commons    | open data commons attribution license(?: version| v)?(?: 1 0)?
pddl-1.0         | commons    | open data commons public domain dedication and license(?: 1 0)?
ofl-1.1          | sil        | sil open font license(?: version| v)?(?: 1 1)?
oldap-2.8        | openldap   | openldap public license(?: version| v)?(?: 2 8)?
openssl          | openssl    | openssl license
osl-1.0          | open       | open software license (?:version |v )?1 0
osl-2.1          | open       | open software license (?:version |v )?2 1
osl-3.0          | open       | open software license(?: version| v)?(?: 3 0)?
parity-7.0       | parity     | parity public license(?: version| v)?(?: 7 0)?
php-3.01         | php        | php license(?: version| v)?(?: 3 01)?
polyform-nc      | polyform   | polyform noncommercial license(?: 1 0 0)?
polyform-sb      | polyform   | polyform small business license(?: 1 0 0)?
postgresql       | postgresql | postgresql licen[cs]e
psf-2.0          | python     | python software foundation license(?: agreement)?(?: version| v)?(?: 2)?
qpl-1.0          | public     | q public license(?: version| v)?(?: 1 0)?
rpl-1.5          | reciprocal | reciprocal public license(?: version| v)?(?: 1 5)?
ruby             | ruby       | ruby license
sgi-b-2.0        | sgi        | sgi free software license b(?: version| v)?(?: 2 0)?
sissl            | sun        | sun industry standards source license
sleepycat        | sleepycat  | sleepycat license
spl-1.0          | sun        | sun public license(?: version| v)?(?: 1 0)?
sspl-1.0         | server     | server side public license(?: version| v)?(?: 1 0)?
unicode-dfs-2016 | unicode    | unicode (?:license agreement|terms of use)
unlicense        | unlicense  | (?:the )?unlicense
upl-1.0          | universal  | universal permissive license(?: version| v)?(?: 1 0)?
vim              | vim        | vim license
w3c              | w3c        | w3c software (?:notice and )?license
watcom-1.0       | watcom     | sybase open watcom public license(?: version| v)?(?: 1 0)?
wtfpl            | what       | do what the f[a-z]* you want to public license
x11              | x11        | x11 license
zlib             | zlib       | zlib license
zpl-2.1          | zope       | zope public license(?: version| v)?(?: 2 1)?
"""

# Sentences of license texts and headers, which state a license without naming it in full.
# The longer BSD texts hold the sentence of the shorter ones, so their rules reach over it.
NOTICES = r"""
mit              | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
isc              | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd-2-clause     | redistributions | redistributions in binary form must reproduce the above copyright notice
bsd-4-clause     | advertising| (?:redistributions in binary form must reproduce the above copyright notice (?:[^ ]+ ){0,40}?)?all advertising materials mentioning features or use of this software must display the following acknowledge?ment(?: (?:[^ ]+ ){0,60}?endorse or promote products derived from this software without specific prior written permission)?
bsd-3-clause     | endorse    | (?:redistributions in binary form must reproduce the above copyright notice (?:[^ ]+ ){0,60}?)?endorse or promote products derived from this software without specific prior written permission
gpl-2.0-or-later | either     | (?:gnu )?general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | either     | (?:gnu )?general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later| either     | (?:gnu )?lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
apache-2.0       | compliance | you may not use this file except in compliance with the license
mpl-2.0          | subject    | source code form is subject to the terms of the mozilla public license v 2 0
unlicense        | unencumbered | free and unencumbered software released into the public domain
public-domain    | dedicate   | dedicated? (?:this work |it )?to the public domain
cc0-1.0          | waived     | waived all copyright and related or neighboring rights
zlib             | origin     | the origin of this software must not be misrepresented
agpl-3.0-or-later| affero     | (?:gnu )?affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-3.0-or-later| lesser     | (?:gnu )?lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.0-or-later| library    | (?:gnu )?library general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-1.0          | mercy      | the license agreements of most software companies try to keep users at the mercy of those companies
gpl-2.0          | contrast   | by contrast the gnu general public license is intended to guarantee your freedom to share and change free software
gpl-3.0          | copyleft   | the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0         | copyleft   | the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl-2.0         | released   | this is the first released version of the library gpl
lgpl-2.1         | released   | this is the first released version of the lesser gpl
lgpl-3.0         | incorporates | this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
gfdl-1.1         | documentation | modify this document under the terms of the gnu free documentation license version 1 1
gfdl-1.2         | documentation | modify this document under the terms of the gnu free documentation license version 1 2
gfdl-1.3         | documentation | modify this document under the terms of the gnu free documentation license version 1 3
mpl-1.0          | mozilla    | the contents of this file are subject to the mozilla public license version 1 0
mpl-1.1          | mozilla    | the contents of this file are subject to the mozilla public license version 1 1
artistic-1.0     | semblance  | the copyright holder maintains some semblance of artistic control
artistic-2.0     | establishes| this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
bsl-1.0          | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
0bsd             | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
ncsa             | deal       | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction
mit-0            | furnished  | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
postgresql       | agreement  | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd             | documentation | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
unicode-dfs-2016 | unicode    | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
upl-1.0          | condition  | subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software
wtfpl            | verbatim   | permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
vim              | unmodified | there are no restrictions on distributing unmodified copies of vim except that they must include this license text
psf-2.0          | psf        | psf hereby grants licensee a nonexclusive royalty free world wide license
ofl-1.1          | font       | this font software is licensed under the sil open font license version 1 1
epl-1.0          | eclipse    | made available under the terms of the eclipse public license v ?1 0
epl-2.0          | eclipse    | made available under the terms of the eclipse public license (?:v ?)?2 0
cpl-1.0          | accompanying | the accompanying program is provided under the terms of this common public license
ipl-1.0          | accompanying | the accompanying program is provided under the terms of this ibm public license
cddl-1.0         | distribution | the contents of this file are subject to the terms of the common development and distribution license
ecl-2.0          | educational| licensed under the educational community license version 2 0 the license you may not use this file except in compliance with the license
busl-1.1         | business   | the business source license this document or the license is not an open source license
sspl-1.0         | functionality | if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available via network download to everyone at no charge under the terms of this license
w3c              | holders    | is being provided by the copyright holders under the following license
qpl-1.0          | regulated  | freedom to share and change the software regulated by this license
odbl-1.0         | database   | is made available under the open database license
cc-by-4.0        | bound      | agree to be bound by the terms and conditions of this creative commons attribution 4 0 international public license
cc-by-sa-4.0     | bound      | agree to be bound by the terms and conditions of this creative commons attribution sharealike 4 0 international public license
cc-by-nd-4.0     | bound      | agree to be bound by the terms and conditions of this creative commons attribution noderivatives 4 0 international public license
cc-by-nc-4.0     | bound      | agree to be bound by the terms and conditions of this creative commons attribution noncommercial 4 0 international public license
cc-by-nc-sa-4.0  | bound      | agree to be bound by the terms and conditions of this creative commons attribution noncommercial sharealike 4 0 international public license
cc-by-nc-nd-4.0  | bound      | agree to be bound by the terms and conditions of this creative commons attribution noncommercial noderivatives 4 0 international public license
cc-by-3.0        | unported   | licensed under (?:a|the) creative commons attribution 3 0 unported license
cc-by-sa-3.0     | unported   | licensed under (?:a|the) creative commons attribution sharealike 3 0 unported license
cc-by-nd-3.0     | unported   | licensed under (?:a|the) creative commons attribution noderivs 3 0 unported license
cc-by-nc-3.0     | unported   | licensed under (?:a|the) creative commons attribution noncommercial 3 0 unported license
cc-by-nc-sa-3.0  | unported   | licensed under (?:a|the) creative commons attribution noncommercial sharealike 3 0 unported license
cc-by-nc-nd-3.0  | unported   | licensed under (?:a|the) creative commons attribution noncommercial noderivs 3 0 unported license
proprietary      | reserved   | copyright(?: c)? (?:[0-9]{4} )?(?:[^ ]+ ){0,6}all rights reserved
"""

# Words that point to some license without telling which.
MENTIONS = r"""
unknown-license  | under      | (?:licensed|released|distributed|available) under (?:the |an? )?(?:terms of (?:the |an? )?)?(?:[^ ]+ ){1,8}?licen[cs]e(?: version [0-9]+(?: [0-9]+)?)?
open-source      | open       | open source license
creative-commons | commons    | creative commons license
gpl              | general    | (?:gnu )?general public license
gpl              | gpl        | gnu gpl
bsd              | bsd        | bsd(?: style)? license
apache           | apache     | apache license
cc-by            | cc         | cc by
cc-by-sa         | cc         | cc by sa
cc-by-nd         | cc         | cc by nd
"""


def _parse(table: str, sureness: int) -> list[tuple[str, str, str, int]]:
    return [(*(part.strip() for part in line.split("|", 2)), sureness) for line in table.strip().splitlines()]


def license_rules() -> list[tuple[str, str, str, int]]:
    """``(label, keyword, pattern, sureness)`` of every rule, in order.

    Besides the tables, each label has a rule for its machine-readable
    identifier line.
    """
    named = _parse(NAMES, NAME)
    labels = list(dict.fromkeys(label for label, *_ in named))
    identifiers = [
        (label, "spdx", "spdx license identifier " + label.replace("-", " ").replace(".", " ") + "(?: only| or later)?", IDENTIFIER)
        for label in labels
    ]
    return identifiers + _parse(NOTICES, NOTICE) + named + _parse(MENTIONS, MENTION)

"""Signatures of software and content licenses.

Patterns read a text's lower-case words with one space between them and match whole words; punctuation is
gone, so ``GPL-3.0`` reads ``gpl 3 0``. Every line holds a label, a string without which the pattern
cannot match, and the pattern. Lines stand in order of priority, the sections in falling certainty.
"""

#: Sentences of the license texts themselves and of the notices that files carry.
NOTICES = r"""
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy(?: \S+){1,40} without restriction(?: \S+){1,30} and to permit persons to whom the software is furnished to do so the software is provided as is
x11 | shall not be used in advertising | except as contained in this notice the name of (?:\S+ ){1,6}shall not be used in advertising or otherwise to promote the sale
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
ntp | permission to use copy modify | permission to use copy modify and distribute this software and its documentation for any purpose(?: with or without fee)? is hereby granted provided that
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
bsd-3-clause | endorse or promote products | neither the name(?: \S+){1,14} may be used to endorse or promote products derived from this software
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
apache-2.0 | apache license | licensed under the apache license version 2 0
apache-2.0 | compliance with the license | you may not use this file except in compliance with the license
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
agpl-3.0 | affero general public | gnu affero general public license as published by the free software foundation (?:either )?version 3
agpl-3.0 | affero general public | preamble the gnu affero general public license is a free copyleft license
lgpl-2.1 | lesser general public | gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | lesser general public | gnu lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2.0 | library general public | gnu library general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | general public license | gnu general public license as published by the free software foundation (?:either )?version 3
gpl-2.0 | general public license | gnu general public license as published by the free software foundation (?:either )?version 2
gpl-1.0 | general public license | gnu general public license as published by the free software foundation (?:either )?version 1
gpl-2.0 | designed to take away your freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | practical works are designed | the licenses for most software and other practical works are designed to take away your freedom
gfdl | free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla public | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla public | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0 | eclipse public | program and the accompanying materials are made available under the terms of the eclipse public license (?:v|version )? ?2 0
epl-1.0 | eclipse public | program and the accompanying materials are made available under the terms of the eclipse public license (?:v|version )? ?1 0
cddl-1.0 | common development and distribution | the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0 | boost software | distributed under the boost software license version 1 0
bsl-1.0 | machine executable object code | unless such copies or derivative works are solely in the form of machine executable object code
zlib | misrepresented | altered source versions must be plainly marked as such and must not be misrepresented
zlib | any damages arising | in no event will the authors be held liable for any damages arising from the use of this software
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
cc0-1.0 | waived all copyright | has waived all copyright and related or neighboring rights
cc0-1.0 | dedicated the work | the person who associated a work with this deed has dedicated the work to the public domain
wtfpl | do what the fuck | do what the fuck you want to public license
artistic-2.0 | artistic license | the artistic license 2 0 copyright
artistic-1.0 | semblance of artistic control | copyright holder maintains some semblance of artistic control over the development
ofl-1.1 | open font | this font software is licensed under the sil open font license version 1 1
psf-2.0 | python software foundation | python software foundation license version 2
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
php-3.01 | php software | this product includes php software freely available from
ms-pl | this license governs use | this license governs use of the accompanying software if you use the software you accept this license
postgresql | without a written agreement | without fee and without a written agreement is hereby granted provided that the above copyright notice
ncsa | neither the names of | neither the names of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse
elastic-2.0 | hosted or managed service | you may not provide the software to third parties as a hosted or managed service
busl-1.1 | make non production use | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
odbl-1.0 | open database | this (?:\S+ ){1,6}is made available under the open database license
proprietary | all rights reserved | all rights reserved(?: \S+){0,12} (?:unauthorized|unauthorised) (?:copying|use|reproduction|distribution)
proprietary | confidential | proprietary and confidential(?: \S+){0,8} (?:copying|disclosure|distribution|information)
"""

#: Addresses at which license texts are published.
ADDRESSES = r"""
apache-2.0 | apache org | apache org licenses license 2 0
apache-1.1 | apache org | apache org licenses license 1 1
agpl-3.0 | gnu org | gnu org licenses agpl(?: 3 0)?
lgpl-2.1 | gnu org | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 | gnu org | gnu org licenses lgpl(?: 3 0)?
gpl-2.0 | gnu org | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gnu org | gnu org licenses gpl(?: 3 0)?
gfdl | gnu org | gnu org (?:licenses|copyleft) fdl
mit | opensource org | opensource org licenses? mit(?: license)?
bsd-3-clause | opensource org | opensource org licenses? bsd(?: 3 clause| license)?
bsd-2-clause | opensource org | opensource org licenses? bsd 2 clause
mpl-2.0 | mozilla org | mozilla org (?:en us )?mpl 2 0
epl-2.0 | eclipse org | eclipse org legal epl (?:v20|2 0)
epl-1.0 | eclipse org | eclipse org legal epl v10
bsl-1.0 | boost org | boost org license 1 0
unlicense | unlicense org | unlicense org
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero 1 0
public-domain | creativecommons org | creativecommons org publicdomain mark
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa
cc-by-nc | creativecommons org | creativecommons org licenses by nc
cc-by-nd | creativecommons org | creativecommons org licenses by nd
cc-by-sa | creativecommons org | creativecommons org licenses by sa
cc-by | creativecommons org | creativecommons org licenses by
ofl-1.1 | scripts sil org | scripts sil org ofl
odbl-1.0 | opendatacommons org | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons org | opendatacommons org licenses by
wtfpl | wtfpl net | wtfpl net
"""

#: Names of licenses with their version or terms.
NAMES = r"""
agpl-3.0 | affero | (?:gnu )?affero (?:general public|gpl)(?: licen[sc]e)?(?: version| v)? ?3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser (?:general public|gpl)(?: licen[sc]e)?(?: version| v)? ?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser (?:general public|gpl)(?: licen[sc]e)?(?: version| v)? ?3(?: 0)?
lgpl-2.0 | library general | (?:gnu )?library general public licen[sc]e(?: version| v)? ?2(?: 0)?
gpl-3.0 | general public | (?:gnu )?general public licen[sc]e(?: version| v)? ?3(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public licen[sc]e(?: version| v)? ?2(?: 0)?
gpl-1.0 | general public | (?:gnu )?general public licen[sc]e(?: version| v)? ?1(?: 0)?
agpl-3.0 | agpl | agpl ?(?:v ?)?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | lgpl ?(?:v ?)?2 1(?: only| or later)?
lgpl-3.0 | lgpl | lgpl ?(?:v ?)?3(?: 0)?(?: only| or later)?
gpl-3.0 | gpl | gpl ?(?:v ?)?3(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | gpl ?(?:v ?)?2(?: 0)?(?: only| or later)?
apache-2.0 | apache | apache (?:software )?licen[sc]e(?: version| v)? ?2(?: 0)?
apache-2.0 | apache | apache 2 0(?: licen[sc]e)?
apache-1.1 | apache | apache (?:software )?licen[sc]e(?: version| v)? ?1 1
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[sc]e)?
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?
bsd-2-clause | bsd | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) licen[sc]e
0bsd | bsd | (?:zero clause bsd|0bsd)(?: licen[sc]e)?
mpl-2.0 | mozilla public | mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
mpl-1.1 | mozilla public | mozilla public licen[sc]e(?: version| v)? ?1 1
epl-2.0 | eclipse public | eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
epl-1.0 | eclipse public | eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] 0)?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] 0)?
cc-by-nc | cc by | cc by nc(?: [1-4] 0)?
cc-by-nd | cc by | cc by nd(?: [1-4] 0)?
cc-by-sa | cc by | cc by sa(?: [1-4] 0)?
cc-by | cc by | cc by [1-4] 0
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] 0)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1-4] 0)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] 0)?
cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1-4] 0)?
cc-by | creative commons | creative commons attribution(?: [1-4] 0)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative commons | creative commons zero
gfdl | documentation licen | (?:gnu )?free documentation licen[sc]e(?: version| v)?(?: 1 [1-3])?
bsl-1.0 | boost software | boost software licen[sc]e(?: version)?(?: 1 0)?
ofl-1.1 | open font | (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
artistic-2.0 | artistic | artistic licen[sc]e(?: version)? 2 0
cddl-1.0 | common development | common development and distribution licen[sc]e
cpl-1.0 | common public | common public licen[sc]e(?: version)?(?: 1 0)?
cpal-1.0 | common public | common public attribution licen[sc]e
eupl-1.2 | european union | european union public licen[sc]e(?: v| version)?(?: ?1 [12])?
cecill | cecill | cecill(?: [bc])?(?: free software)?(?: licen[sc]e)?(?: agreement)?
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
osl-3.0 | open software | open software licen[sc]e(?: v| version)?(?: ?3 0)?
afl-3.0 | academic free | academic free licen[sc]e(?: v| version)?(?: ?3 0)?
upl-1.0 | universal permissive | universal permissive licen[sc]e
mulan-psl | mulan | mulan (?:permissive software licen[sc]e|psl)(?: v2)?
odbl-1.0 | open database | open database licen[sc]e
odc-by-1.0 | open data commons | open data commons attribution licen[sc]e
pddl-1.0 | public domain dedication | public domain dedication and licen[sc]e
cdla | community data | community data licen[sc]e agreement(?: permissive| sharing)?
sspl-1.0 | server side public | server side public licen[sc]e
busl-1.1 | business source | business source licen[sc]e
elastic-2.0 | elastic | elastic licen[sc]e(?: 2 0| v2)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?
openrail | responsible ai | responsible ai licen[sc]e
llama | llama | llama ?[234]?(?: [0-9])? community licen[sc]e(?: agreement)?
ogl-uk | open government | open government licen[sc]e(?: v[1-3]| v?[1-3] 0)?
"""

#: Names without version, and loose statements.
MENTIONS = r"""
agpl | affero | (?:gnu )?affero general public licen[sc]e
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
agpl | agpl | agpl
lgpl | lgpl | lgpl
gpl | gpl | (?:gnu )?gpl(?: licen[sc]ed?)?
gpl | general public | general public licen[sc]e
apache | apache | apache licen[sc]ed?
mit | licen | licen[sc]ed? (?:under )?(?:the )?mit(?: licen[sc]e)?
mit | licen | (?:the )?(?:mit|expat|mit x11) licen[sc]ed?
bsd | bsd | bsd (?:style )?licen[sc]ed?
isc | isc | isc licen[sc]ed?
zlib | zlib | zlib(?: libpng)? licen[sc]ed?
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
artistic | artistic | artistic licen[sc]e
python | python | python (?:software foundation )?licen[sc]e
php | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
beerware | beer | beer ?ware(?: licen[sc]e)?
creative-commons | creative commons | creative commons(?: licen[sc]ed?)?
public-domain | public domain | (?:in|into|to|under) the public domain
freeware | freeware | (?:is|as) freeware
shareware | shareware | (?:is|as) shareware
copyleft | copyleft | copyleft
commercial | commercial licen | (?:a|under|requires) commercial licen[sc]e
non-commercial | commercial use | (?:for )?non ?commercial use only
non-commercial | purposes only | for (?:research|evaluation|educational|personal)(?: \S+){0,3} purposes only
proprietary | proprietary | proprietary (?:software|licen[sc]e)
proprietary | all rights | all rights reserved
"""

#: Words that name a license wherever they stand in a row; every place of them counts.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: How sure a detection of each section makes that the text is under a license or quotes one.
SECTIONS = ((NOTICES, 0.95), (ADDRESSES, 0.9), (NAMES, 0.7), (MENTIONS, 0.4))


def rules() -> list[tuple[str, str, str, float]]:
    """Label, needed string, pattern and certainty of every rule, the most important first.

    Every versioned license also has its identifier tag, as source files state it in one line.
    """
    lines = [(*(part.strip() for part in line.split(" | ", 2)), sure) for text, sure in SECTIONS for line in text.strip().splitlines()]
    labels = dict.fromkeys(label for label, _, _, _ in lines)
    words = {label: label.replace(".", " ").replace("-", " ") for label in labels}
    tags = [(label, "spdx license identifier", f"spdx license identifier {words[label]}(?: only| or later)?", 0.95)
            for label in sorted(labels, key=lambda x: -len(x))]
    return tags + lines

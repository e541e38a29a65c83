"""Signatures of licenses and notices, from the surest to the vaguest.

One rule a line: label, keyword and regular expression.  Texts are compared as
lower-cased words with single spaces between them, so ``BSD-3-Clause`` is
``bsd 3 clause`` and ``author's`` is ``author s``.  A text without the keyword
is not searched for the expression.
"""

#: Sentences that only the text or the standard header of a license has.
TEXTS = """
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.{0,900}?substantial portions of the software
mit-0 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software.{0,400}?to permit persons to whom the software is furnished to do so the software is provided
x11 | dealings in this software without prior written authorization | except as contained in this notice the name of the x consortium shall not be used.{0,200}?prior written authorization
isc | permission to use copy modify and or distribute | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | permission to use copy modify and or distribute | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd-4-clause | all advertising materials mentioning features | redistribution and use in source and binary forms.{0,900}?all advertising materials mentioning features or use of this software must display
bsd-3-clause | redistribution and use in source and binary forms | redistribution and use in source and binary forms.{0,900}?neither the names? of .{1,200}?may be used to endorse or promote products
bsd-2-clause | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
apache-2.0 | you may not use this file except in compliance | licensed under the apache license version 2 0.{0,80}?you may not use this file except in compliance with the license
apache-2.0 | subject to the terms and conditions of this license each contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1 | this product includes software developed by the apache | the end user documentation included with the redistribution.{0,200}?this product includes software developed by the apache software foundation
agpl-3.0 | affero general public license | under the terms of the gnu affero general public license as published by the free software foundation (?:either )?version 3
lgpl-3.0 | lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1 | lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-2.0 | library general public license | under the terms of the gnu library general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | general public license as published by | under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3
gpl-2.0 | general public license as published by | under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | free copyleft license for software | the gnu general public license is a free copyleft license for software and other kinds of works
gfdl-1.3 | free documentation license | under the terms of the gnu free documentation license version 1 3
gfdl-1.2 | free documentation license | under the terms of the gnu free documentation license version 1 2
gfdl-1.1 | free documentation license | under the terms of the gnu free documentation license version 1 1
mpl-2.0 | source code form is subject to the terms | this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0
mpl-1.1 | contents of this file are subject to the mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0 | eclipse public license | made available under the terms of the eclipse public license (?:v|v |version )?2 0
epl-1.0 | eclipse public license | made available under the terms of the eclipse public license (?:v|v |version )?1 0
cddl-1.0 | common development and distribution license | subject to the terms of the common development and distribution license.{0,60}?you may not use this file except
zlib | altered source versions must be plainly marked | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0 | a copy of the software and accompanying documentation | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | free and unencumbered software | this is free and unencumbered software released into the public domain
wtfpl | do what the fuck you want to | you just do what the fuck you want to
cc0-1.0 | waived all copyright | to the extent possible under law .{1,200}?waived all copyright and related or neighboring rights
artistic-2.0 | artistic license | this package is free software you can redistribute it and or modify it under the terms of the artistic license v(?:ersion)? 2 0
ofl-1.1 | this font software is licensed under | this font software is licensed under the sil open font license version 1 1
python-2.0 | python software foundation license | psf hereby grants licensee a nonexclusive royalty free world wide license
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
postgresql | without a written agreement is hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
ncsa | with the software without restriction | neither the names? of .{1,200}?nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission the software is provided
json | used for good not evil | the software shall be used for good not evil
beerware | beer ware license | as long as you retain this notice you can do whatever you want with this stuff
vim | vim license | distribute a modified vim
"""

#: Names with a version.
VERSIONS = """
apache-2.0 | apache | apache (?:software )?licen[sc]e (?:v|v |version )?2(?: 0)?
apache-2.0 | apache 2 | apache 2(?: 0)? licen[sc]ed?
apache-2.0 | apache 2 0 | apache 2 0
apache-1.1 | apache | apache (?:software )?licen[sc]e (?:v|v |version )?1 1
apache-1.0 | apache | apache (?:software )?licen[sc]e (?:v|v |version )?1 0
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e (?:v|v |version )?3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?
agpl-1.0 | affero | (?:gnu )?affero general public licen[sc]e (?:v|v |version )?1(?: 0)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e (?:v|v |version )?3(?: 0)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e (?:v|v |version )?2 1
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?v?2 1(?: only| or later)?
lgpl-2.0 | general public | (?:gnu )?(?:lesser|library) general public licen[sc]e (?:v|v |version )?2(?: 0)?
lgpl-2.0 | lgpl | (?:gnu )?lgpl ?v?2(?: 0)?(?: only| or later)?
gpl-3.0 | general public | (?:gnu )?general public licen[sc]e (?:v|v |version )?3(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?
gpl-2.0 | general public | (?:gnu )?general public licen[sc]e (?:v|v |version )?2(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?
gpl-1.0 | general public | (?:gnu )?general public licen[sc]e (?:v|v |version )?1(?: 0)?
gfdl-1.3 | free documentation | (?:gnu )?free documentation licen[sc]e (?:v|v |version )?1 3
gfdl-1.2 | free documentation | (?:gnu )?free documentation licen[sc]e (?:v|v |version )?1 2
gfdl-1.1 | free documentation | (?:gnu )?free documentation licen[sc]e (?:v|v |version )?1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e (?:v|v |version )?2(?: 0)?
mpl-2.0 | mpl | mpl ?v?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e (?:v|v |version )?1 1
mpl-1.1 | mpl | mpl ?v?1 1
mpl-1.0 | mozilla | mozilla public licen[sc]e (?:v|v |version )?1 0
epl-2.0 | eclipse | eclipse public licen[sc]e (?:v|v |version )?2(?: 0)?
epl-2.0 | epl | epl ?v?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e (?:v|v |version )?1(?: 0)?
epl-1.0 | epl | epl ?v?1(?: 0)?
edl-1.0 | eclipse distribution | eclipse distribution licen[sc]e (?:v|v |version )?1(?: 0)?
eupl-1.2 | european union public | european union public licen[sc]e (?:v|v |version )?1 2
eupl-1.2 | eupl | eupl ?v?1 2
eupl-1.1 | european union public | european union public licen[sc]e (?:v|v |version )?1 1
eupl-1.1 | eupl | eupl ?v?1 1
cddl-1.1 | cddl | cddl ?v?1 1
cddl-1.0 | cddl | cddl ?v?1(?: 0)?
cddl-1.0 | common development and distribution | common development and distribution licen[sc]e (?:v|v |version )?1(?: 0)?
cpl-1.0 | common public | common public licen[sc]e (?:v|v |version )?1(?: 0)?
osl-3.0 | open software | open software licen[sc]e (?:v|v |version )?3(?: 0)?
afl-3.0 | academic free | academic free licen[sc]e (?:v|v |version )?3(?: 0)?
artistic-2.0 | artistic | artistic licen[sc]e (?:v|v |version )?2(?: 0)?
artistic-1.0 | artistic | artistic licen[sc]e (?:v|v |version )?1(?: 0)?
bsl-1.0 | boost | boost software licen[sc]e(?: (?:v|v |version )?1(?: 0)?)?
busl-1.1 | business source | business source licen[sc]e(?: (?:v|v |version )?1 1)?
sspl-1.0 | server side public | server side public licen[sc]e(?: (?:v|v |version )?1(?: 0)?)?
elastic-2.0 | elastic | elastic licen[sc]e (?:v|v |version )?2(?: 0)?
ofl-1.1 | open font | (?:sil )?open font licen[sc]e (?:v|v |version )?1 1
cecill-2.1 | cecill | cecill ?v?2 1
cecill-2.0 | cecill | cecill ?v?2(?: 0)?
mulan-2.0 | mulan | mulan (?:permissive software licen[sc]e|psl) ?v?2
ms-pl | microsoft public | microsoft public licen[sc]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e
bsd-4-clause | bsd | (?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)(?: licen[sc]e)?
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)(?: licen[sc]e)?
bsd-2-clause | bsd | (?:simplified bsd|freebsd|(?:2|two) clause bsd|bsd (?:2|two) clause) licen[sc]e
bsd-2-clause | bsd 2 clause | bsd 2 clause
0bsd | bsd | (?:zero|0) clause bsd(?: licen[sc]e)?
mit-0 | mit | mit (?:no attribution|0)(?: licen[sc]e)
cc-by-nc-nd-4.0 | nc nd 4 0 | (?:cc )?by nc nd 4 0
cc-by-nc-nd-3.0 | nc nd 3 0 | (?:cc )?by nc nd 3 0
cc-by-nc-sa-4.0 | nc sa 4 0 | (?:cc )?by nc sa 4 0
cc-by-nc-sa-3.0 | nc sa 3 0 | (?:cc )?by nc sa 3 0
cc-by-nc-4.0 | by nc 4 0 | (?:cc )?by nc 4 0
cc-by-nc-3.0 | by nc 3 0 | (?:cc )?by nc 3 0
cc-by-nc-2.0 | by nc 2 0 | (?:cc )?by nc 2 0
cc-by-sa-4.0 | by sa 4 0 | (?:cc )?by sa 4 0
cc-by-sa-3.0 | by sa 3 0 | (?:cc )?by sa 3 0
cc-by-sa-2.0 | by sa 2 0 | (?:cc )?by sa 2 0
cc-by-nd-4.0 | by nd 4 0 | (?:cc )?by nd 4 0
cc-by-nd-3.0 | by nd 3 0 | (?:cc )?by nd 3 0
cc-by-4.0 | cc by 4 0 | cc by 4 0
cc-by-3.0 | cc by 3 0 | cc by 3 0
cc-by-2.0 | cc by 2 0 | cc by 2 0
cc-by-nc-nd-4.0 | noderivatives 4 0 | attribution noncommercial noderivatives 4 0(?: international)?
cc-by-nc-sa-4.0 | sharealike 4 0 | attribution noncommercial sharealike 4 0(?: international)?
cc-by-nc-4.0 | noncommercial 4 0 | attribution noncommercial 4 0(?: international)?
cc-by-sa-4.0 | sharealike 4 0 | attribution sharealike 4 0(?: international)?
cc-by-nd-4.0 | noderivatives 4 0 | attribution noderivatives 4 0(?: international)?
cc-by-4.0 | attribution 4 0 | creative commons attribution 4 0(?: international)?
cc-by-sa-3.0 | alike 3 0 | attribution share ?alike 3 0(?: unported)?
cc-by-3.0 | attribution 3 0 | creative commons attribution 3 0(?: unported)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
odbl-1.0 | odbl | odbl(?: ?v?1(?: 0)?)?
odbl-1.0 | open database | open database licen[sc]e(?: (?:v|v |version )?1(?: 0)?)?
odc-by-1.0 | open data commons attribution | open data commons attribution licen[sc]e(?: (?:v|v |version )?1(?: 0)?)?
pddl-1.0 | public domain dedication and licen | public domain dedication and licen[sc]e(?: (?:v|v |version )?1(?: 0)?)?
cdla-permissive-2.0 | community data | community data licen[sc]e agreement permissive (?:version )?2 0
cdla-sharing-1.0 | community data | community data licen[sc]e agreement sharing (?:version )?1 0
ogl-3.0 | open government | open government licen[sc]e (?:v|v |version )?3(?: 0)?
openrail | openrail | (?:bigscience |creativeml )?openrail(?: m)?
llama | llama | llama (?:2|3|3 1|3 2|3 3|4) community licen[sc]e
"""

#: Names without a version.
NAMES = """
mit | mit licen | (?:the )?mit licen[sc]ed?
mit | under mit | (?:licen[sc]ed|released|distributed|available) under mit
mit | licen | licen[sc]e mit
x11 | x11 licen | x11 licen[sc]e
isc | isc licen | isc licen[sc]e
apache | apache | apache (?:software )?licen[sc]ed?
agpl | affero general public | (?:gnu )?affero general public licen[sc]e
agpl | agpl | (?:gnu )?agpl
lgpl | lesser general public | (?:gnu )?lesser general public licen[sc]e
lgpl | library general public | (?:gnu )?library general public licen[sc]e
lgpl | lgpl | (?:gnu )?lgpl
gpl | general public licen | (?:gnu )?general public licen[sc]e
gpl | gpl | (?:gnu )?gpl
gfdl | free documentation licen | (?:gnu )?free documentation licen[sc]e
gfdl | gfdl | gfdl
mpl | mozilla public | mozilla public licen[sc]e
epl | eclipse public | eclipse public licen[sc]e
eupl | european union public | european union public licen[sc]e
cddl | common development and distribution | common development and distribution licen[sc]e
artistic | artistic licen | artistic licen[sc]e
bsd | bsd | bsd (?:style )?licen[sc]ed?
bsd | under bsd | (?:licen[sc]ed|released|distributed|available) under (?:the )?bsd
zlib | zlib | zlib(?: libpng)? licen[sc]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
postgresql | postgresql licen | postgresql licen[sc]e
python | python software foundation licen | python software foundation licen[sc]e
php | php licen | php licen[sc]e
ruby | ruby licen | ruby licen[sc]e
perl | same terms as perl | (?:under the )?same terms as perl(?: itself)?
openssl | openssl licen | openssl licen[sc]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e
ofl | open font licen | (?:sil )?open font licen[sc]e
elastic | elastic licen | elastic licen[sc]e
beerware | beerware | beerware(?: licen[sc]e)?
cecill | cecill | cecill(?: b| c)?
cc-by-nc-nd | nc nd | cc by nc nd
cc-by-nc-nd | noderiv | attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | nc sa | cc by nc sa
cc-by-nc-sa | alike | attribution non ?commercial share ?alike
cc-by-nc | by nc | cc by nc
cc-by-nc | attribution non | creative commons attribution non ?commercial
cc-by-sa | by sa | cc by sa
cc-by-sa | attribution share | creative commons attribution share ?alike
cc-by-nd | by nd | cc by nd
cc-by-nd | attribution no | creative commons attribution no ?deriv(?:ative)?s
cc-by | cc by | cc by
cc-by | creative commons attribution | creative commons attribution
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa
cc-by-nc | creativecommons org | creativecommons org licenses by nc
cc-by-sa | creativecommons org | creativecommons org licenses by sa
cc-by-nd | creativecommons org | creativecommons org licenses by nd
cc-by | creativecommons org | creativecommons org licenses by
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero
apache-2.0 | apache org licenses | apache org licenses license 2 0
mit | opensource org licenses | opensource org licenses mit
creative-commons | creative commons licen | creative commons licen[sc]ed?
"""

#: Notices that name no license.
NOTICES = """
public-domain | public domain | (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
proprietary | proprietary | proprietary and confidential
proprietary | unauthorized copying | unauthorized copying of this (?:file|software|document)
proprietary | may not be reproduced | may not be reproduced (?:or distributed )?(?:in any form )?without (?:the )?(?:prior )?(?:written )?permission
proprietary | end user licen | end user licen[sc]e agreement
non-commercial | non commercial | for non commercial (?:use|purposes) only
non-commercial | noncommercial | for noncommercial (?:use|purposes) only
non-commercial | personal use only | for personal use only
no-ai-training | may not be used | may not be used (?:to train|for training) (?:artificial intelligence|ai|machine learning|language)(?: models?)?
reserved | rights reserved | (?:all|some) rights reserved
reserved | alle rechte vorbehalten | alle rechte vorbehalten
reserved | tous droits | tous droits réservés
reserved | todos los derechos | todos los derechos reservados
copyright | copyright | copyright (?:c |© )?(?:19|20)[0-9][0-9]
"""

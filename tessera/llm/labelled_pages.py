"""Labelled pages for the main-text model, all made up.

``main=1`` marks an element that is main text with all it holds, ``main=0`` one
inside it that is not. Everything else is page furniture.
"""

_TEXT = ("The council met on Tuesday to discuss the new bridge, and most of the members spoke in favour of it. "
         "Work is expected to start in spring, although the final cost has not been settled yet.")
_LIST = "<ul><li>Bring warm clothes.</li><li>Take some water with you.</li><li>Two maps</li></ul>"
_NEWS = "<p>" + _TEXT + "</p><p>" + _TEXT[60:] + "</p>" + _LIST
_MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul>"

PAGES = [
    f"<body><nav>{_MENU}</nav><article main=1><h1>A new bridge</h1>{_NEWS}</article><footer>&copy; The Paper. All rights reserved.</footer></body>",
    f"<body><header><a href=/>The Paper</a>{_MENU}</header><main main=1><h1>A new bridge</h1>{_NEWS}<h2>Costs</h2><p>Not known.</p></main><footer><p>Contact us</p></footer></body>",
    f"<body><div class='ad banner'>Buy two, get one free today.</div><article main=1><h1>Bridge</h1>{_NEWS}<ul><li>It is long.</li><li>It is wide.</li></ul></article><aside><h3>Related</h3>{_MENU}</aside></body>",
    f"<body><div id=header><h1>My site</h1></div><div id=menu>{_MENU}</div><div id=content class=post main=1><h2>Holiday</h2>{_NEWS}</div><div id=footer>Copyright 2020</div></body>",
    f"<body><div class='cookie notice'><p>We use cookies to improve your visit. By going on you accept them.</p><form><button>Accept</button></form></div><article main=1><h1>Test</h1>{_NEWS}<div class=ad main=0>Great offers for you, only this week!</div>{_NEWS}</article></body>",
    f"<body><article main=1><h1>Bridge</h1>{_NEWS}<section class=comments main=0><h3>Comments</h3><div class=comment><p>I think that this is a very good idea, and I hope it comes soon.</p></div><div class=comment><p>No!</p></div></section></article><footer>Terms</footer></body>",
    f"<body><div class=wrapper><div class=sidebar>{_MENU}<p>Sign up for our newsletter and never miss a story.</p></div><div class='article body' main=1><h1>Long read</h1>{_NEWS}<blockquote><p>It will change the town.</p></blockquote>{_NEWS}</div></div></body>",
    f"<body><nav class=menu>{_MENU}</nav><main><article main=1><header main=0><a href=/>Paper</a> <p>By our staff</p></header><h1>Bread</h1>{_NEWS}<pre>flour 500 g</pre><table><tr><td>Salt</td><td>10 g</td></tr></table><footer main=0><p>Filed under food</p></footer></article></main></body>",
    f"<body><form class=search><label>Search this site</label></form><div class=content main=1><p>{_TEXT}</p><p>Short.</p><figure><figcaption>The old bridge.</figcaption></figure></div><div id=comments class=comments><h2>Reader comments</h2><p>{_TEXT}</p></div></body>",
    f"<body><div class=notice role=alert>This page has moved to a new address.</div><article class=entry main=1><h1>Moving</h1>{_NEWS}<form main=0><label>Your e-mail address</label><button>Subscribe</button></form><aside main=0><p>More about this: {_TEXT}</p></aside></article></body>",
    f"<body><div class=advert>{_TEXT[:90]}</div><article main=1><h1>Rain</h1><p>Rain.</p><p>{_TEXT}</p><div class=share main=0><a href=/x>Share</a></div><nav main=0>{_MENU}</nav></article><div class=promo><p>Sponsored: new shoes.</p></div><footer>&copy; 2021 &middot; {_TEXT[:80]}</footer></body>",
    f"<body><div class=page><div class=top>{_MENU}</div><div class=text main=1><h1>Letter</h1>{_NEWS}<ol><li>First.</li></ol><dl><dt>Bridge</dt><dd>A way over water.</dd></dl></div><div class='related sidebar'><p>Most read</p>{_MENU}</div><div class=footer><p>Imprint</p></div></div></body>",
    f"<body><div id=header class=header><h1>The Paper</h1><p>News since 1900</p></div><article main=1><h1>Walks</h1>{_NEWS}{_LIST}<p>{_TEXT}</p>{_LIST}</article><aside class=sidebar><p>{_TEXT}</p></aside></body>",
    f"<body><header><h1>My kitchen</h1></header><main main=1><h2>What you need</h2>{_LIST}<h2>How it goes</h2><ol><li>{_TEXT}</li><li>Wait.</li></ol><aside main=0><p>{_TEXT}</p></aside></main><footer><p>{_TEXT}</p></footer></body>",
    f"<body><nav>{_MENU}</nav><div class=post main=1><h1>Trip</h1>{_LIST}<aside main=0><h3>Related</h3><p>{_TEXT}</p></aside>{_NEWS}</div><section class=comments><ul><li>{_TEXT}</li><li>Nice.</li></ul></section></body>",
]

"""Small pages of different layouts and languages, made up for the tests.

Each page is a list of pieces of HTML with whether their text is main text.
"""

TABLE_LAYOUT = [
    ('<table width="760"><tr><td colspan="2"><img src="l.gif"><font size="5">Harbour Model Club</font></td></tr><tr><td width="150">', False),
    ('<a href="a.htm">Home</a><br><a href="b.htm">Meetings</a><br><a href="c.htm">Plans</a><br><a href="d.htm">Links</a></td><td>', False),
    ("<h2>Building the tug Marie</h2>", True),
    ("<p>The hull is planked over nine frames of birch plywood, which were cut on a borrowed band saw last winter.</p>", True),
    ("<p>Once the glue had set, I sanded the planks down to two millimetres and sealed them with thinned resin.</p>", True),
    ("<p>She first sailed in April, and apart from a loose rudder everything held together.</p>", True),
    ('</td></tr><tr><td colspan="2"><font size="1">Copyright 2003 Harbour Model Club. Best viewed at 800 x 600.</font></td></tr></table>', False),
]

UTILITY_NAMES = [
    ('<div class="flex px-4 py-2"><a href="/">Lumen</a><a href="/d">Docs</a><a href="/p">Pricing</a></div>', False),
    ('<div class="max-w-2xl mx-auto px-4">', False),
    ('<h1 class="text-3xl font-bold">Why we moved our queues</h1>', True),
    ('<p class="mt-4">For three years a single broker carried every message between our services, and it did so quietly.</p>', True),
    ('<p class="mt-4">Then traffic doubled within a month. Consumers fell behind, and retries made the backlog worse.</p>', True),
    ('<h2 class="text-xl">What we tried first</h2>', True),
    ('<p class="mt-4">We split the busiest topics by customer, which bought us a few weeks but made ordering harder to reason about.</p>', True),
    ('</div><div class="bg-gray-100 mt-8 p-4 text-sm"><p>© 2023 Lumen Ltd.</p><a href="/t">Terms</a> <a href="/c">Contact</a></div>', False),
]

GERMAN = [
    ('<div class="kopf"><div class="titel">Wanderfreunde Süd</div></div><ul class="leiste"><li><a href="#">Start</a></li><li><a href="#">Touren</a></li>'
     '<li><a href="#">Verein</a></li></ul>', False),
    ('<div class="inhalt"><h1>Über den Grat zur Hütte</h1>', True),
    ("<p>Der Weg beginnt hinter der Kirche und steigt zunächst gemächlich durch einen lichten Buchenwald an.</p>", True),
    ("<p>Nach gut zwei Stunden öffnet sich der Blick auf das Tal, und der schmale Pfad führt weiter am Hang entlang.</p>", True),
    ("<p>Oben wartet die Hütte mit Suppe, Brot und einer Bank in der Sonne.</p></div>", True),
    ('<div class="meinungen"><div class="meinung"><b>Jutta</b><p>Schöne Tour, danke!</p></div><div class="meinung"><b>Karl</b>'
     '<p>Wir waren im Mai dort, es lag noch Schnee.</p></div><div class="meinung"><b>Ina</b><p>Gibt es einen Bus?</p></div></div>', False),
    ('<div class="fuss"><a href="#">Impressum</a> <a href="#">Datenschutz</a></div>', False),
]

SPANISH = [
    ('<div id="cabecera"><a href="/">La Gaceta del Valle</a></div><div id="secciones"><a href="#">Local</a> <a href="#">Deportes</a></div>', False),
    ('<div id="noticia"><h1>El mercado reabre tras las obras</h1>', True),
    ("<p>Los puestos del mercado central volvieron a abrir ayer después de once meses de obras en la cubierta.</p>", True),
    ("<p>Según los comerciantes, la primera mañana fue mejor de lo esperado, sobre todo en las pescaderías.</p>", True),
    ("<p>El ayuntamiento prevé terminar la plaza exterior antes del verano.</p></div>", True),
    ('<div id="lateral"><h3>Lo más leído</h3><ul><li><a href="#">Cortes de agua en tres barrios</a></li><li><a href="#">El equipo gana en casa</a></li>'
     '<li><a href="#">Fiestas: todo el programa</a></li></ul></div><div id="pie">© La Gaceta del Valle. Aviso legal.</div>', False),
]

FRENCH = [
    ('<div><span>Carnet de cuisine</span></div><div><a href="#">Entrées</a> | <a href="#">Plats</a> | <a href="#">Desserts</a></div><div>', False),
    ("<h1>Tarte aux poireaux</h1>", True),
    ("<div>Émincez les poireaux et faites-les fondre doucement dans le beurre pendant une vingtaine de minutes.</div>", True),
    ("<div>Battez les œufs avec la crème, salez, poivrez, puis ajoutez une pincée de muscade fraîchement râpée.</div>", True),
    ("<div>Versez le tout sur la pâte et enfournez jusqu'à ce que le dessus soit bien doré.</div>", True),
    ('</div><div><a href="#">Recette précédente</a> <a href="#">Recette suivante</a></div><div>© 2011 - Tous droits réservés</div>', False),
]

RUSSIAN = [
    ('<div class="x1"><a href="#">Главная</a></div><div class="x1"><a href="#">Архив</a></div><div class="x1"><a href="#">О нас</a></div>', False),
    ('<div class="x7"><h1>Старый мост открыт</h1>', True),
    ("<p>После долгого ремонта старый мост через реку снова открыт для пешеходов и велосипедистов.</p>", True),
    ("<p>Рабочие заменили настил, укрепили опоры и поставили новые фонари вдоль перил.</p>", True),
    ("<p>Движение автомобилей начнётся только следующей весной, сообщили в управлении дорог.</p></div>", True),
    ('<div class="x9"><a href="#">Погода на неделю</a></div><div class="x9"><a href="#">Расписание автобусов</a></div><div class="x3">© 2015</div>', False),
]

FORUM_LIKE_COMMENTS = [
    ('<header><a href="/">pebble notes</a></header><main>', False),
    ("<h1>Keeping bees on a roof</h1>", True),
    ("<p>Our two hives stand behind the lift housing, where the wind is weakest and nobody walks past by accident.</p>", True),
    ("<p>In June they bring in lime blossom from the avenue, and the honey turns pale green and tastes of mint.</p>", True),
    ("<p>The neighbours were sceptical at first. Now they ask when the next jars are ready.</p></main>", True),
    ('<ol><li id="r1"><p>ann, 3 May</p><p>How do you get the boxes down the stairs?</p></li><li id="r2"><p>tom, 4 May</p><p>Lovely pictures.</p></li>'
     '<li id="r3"><p>ann, 4 May</p><p>I tried this once and the bees moved out after a week.</p></li></ol>', False),
    ("<footer><p>Written by hand in Leeds.</p></footer>", False),
]

LINE_BREAKS = [
    ('<center><a href="1.html">back</a> - <a href="index.html">index</a> - <a href="3.html">next</a></center><hr><div>', False),
    ("The lighthouse keeper kept a diary for forty years, and most of it is about the weather.<br><br>", True),
    ("On some days there is only a single word. On others he writes for pages about a ship that never came closer.<br><br>", True),
    ("His daughter gave the books to the museum, where they can be read on request.", True),
    ('</div><hr><center><a href="mailto:a@b.example">mail me</a></center>', False),
]

PORTUGUESE = [
    ('<div class="aviso"><p>Usamos cookies para melhorar a sua visita.</p><button>Aceitar</button></div><div class="topo"><a href="#">Início</a>'
     '<a href="#">Viagens</a></div>', False),
    ('<div class="texto"><h1>Três dias no Douro</h1>', True),
    ("<p>Chegámos de comboio ao fim da tarde, quando o rio já estava na sombra e as vinhas ainda apanhavam sol.</p>", True),
    ("<p>No segundo dia subimos a pé até uma quinta pequena, onde o dono nos mostrou os lagares de granito.</p>", True),
    ("<ul><li>Levar água e chapéu</li><li>Reservar o barco na véspera</li></ul></div>", True),
    ('<div class="base"><p>Todos os direitos reservados.</p><a href="#">Contacto</a></div>', False),
]

SECTIONS = [
    ('<nav><ul><li><a href="#">Guides</a></li><li><a href="#">Reference</a></li></ul></nav><article>', False),
    ("<h1>Sharpening a plane iron</h1>", True),
    ("<section><h2>Flatten the back</h2><p>Only the first centimetre matters. Work it on the coarse stone until the scratches all run one way.</p></section>", True),
    ("<section><h2>Grind the bevel</h2><p>Hold the iron at twenty-five degrees, and dip it in water before it gets too hot to touch.</p></section>", True),
    ("<section><h2>Hone the edge</h2><p>Ten strokes on the fine stone are enough. Then turn it over and take off the burr.</p></section></article>", True),
    ('<aside><h3>More guides</h3><a href="#">Choosing a saw</a></aside><footer>© Bench Works</footer>', False),
]

PAGES = {
    "table layout": TABLE_LAYOUT, "utility names": UTILITY_NAMES, "german": GERMAN, "spanish": SPANISH, "french": FRENCH, "russian": RUSSIAN,
    "comments without names": FORUM_LIKE_COMMENTS, "line breaks": LINE_BREAKS, "portuguese": PORTUGUESE, "sections": SECTIONS,
}

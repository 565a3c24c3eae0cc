"""Labelled samples of long tokens, to tell random strings from ordinary names.

Random samples are drawn evenly from the alphabets that keys are written in.
Ordinary ones join common words of four languages and of programming in the ways
that identifiers, paths and compounds do, some with numbers; dates, counters and
lines of one repeated sign are ordinary too. The samples are the same in every
run and depend on no corpus.
"""

from __future__ import annotations

import random
import string

_DIGITS, _LOWER, _UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "lower case and digits": _LOWER + _DIGITS,
    "upper case and digits": _UPPER + _DIGITS,
    "base32": _UPPER + "234567",
    "base62": _LOWER + _UPPER + _DIGITS,
    "base64": _LOWER + _UPPER + _DIGITS + "+/",
    "base64url": _LOWER + _UPPER + _DIGITS + "-_",
}

_WORDS = [
    """about after again all also and another any are around ask away back because been before began being
    below between book both boy build but call came can change children city close could country cut day did
    different does down each earth eat end enough even every example eye face family far father feet few find
    first follow food for found four from game get girl give good great group grow had hand hard has have head
    hear help her here high him his home house how idea important into its just keep kind know land large last
    late learn leave left letter life light like line list little live long look made make man many may mean
    might mile money more most mother mountain move much must name near need never new next night number off
    often old once one only open other our out over own page paper part people picture place plant play point
    question quick quite read really right river room said same saw say school sea second see seem sentence set
    she should show side small some something sometimes song soon sound state still stop story study such take
    talk tell than that the their them then there these they thing think this those thought three through time
    together too took tree try turn two under until use very walk want watch water way well went were what when
    where which while white who why will with without word work world would write year you young""",
    """abstract access account action active adapter address admin agent alias allow api app append archive
    argument array assert async attribute auth backend base batch binary block boolean branch browser buffer
    build bundle byte cache callback cancel case chain channel char check child class clean client clone close
    cluster code collection column command commit common compile component config connection console constant
    container content context control convert cookie copy core count create current cursor custom data database
    debug decode default delete deploy description detail device dialog dict directory disable dispatch display
    document domain download driver dump dynamic edit element email empty enable encode endpoint engine entity
    entry enum environment error event exception execute exit expand export extension factory failure feature
    fetch field file filter flag flush folder font format frame function gateway generate get global graph grid
    handler hash header height hidden hook host html http icon identifier image implementation import index info
    init input insert instance integer interface internal invalid item iterator java job join json key kernel
    label layer layout length level library limit link listener load local lock log login loop manager map mask
    match matrix max memory menu merge message method metric min mock mode model module monitor mutable name
    namespace native network node notify null number object offset operation option order output override
    package padding panel parameter parent parse patch path pattern payload permission pipeline pixel plugin
    pointer policy pool port prefix preview primary print priority private process profile project property
    protocol provider proxy public query queue random range raw reader record recursive reference refresh
    register registry release remote remove render replace request reset resource response result retry return
    role root route row runtime sample scale schedule schema scope screen script search section select send
    sequence serializer server service session setting shader shape shared signal simple size socket sort source
    spec stack start state static status storage stream string style submit subscribe suffix support switch
    symbol sync syntax system table target task template test text theme thread threshold timeout timestamp
    token toolkit tracker transaction transform trigger type unicode unit update upload url user util valid value
    variable vector verify version view virtual visible warning web widget width window worker wrapper xml yaml
    zip zone""",
    """aber alle als also anderen arbeit auch auf aus bei beispiel berechtigung bereich bericht bild bis buch da
    damit dann das dass dem den der des deutsch die dies doch drei durch eigenschaft ein eine einem einen einer
    entwicklung er erst es fahrt fall fenster firma frau freund ganz geben gegen gehen geld gemeinde genug
    geschichte gesellschaft gesetz gesundheit gibt gross gut haben hand haus heute hier hoch ich ihr immer in
    information ist jahr jetzt jugend kann kein keit kind kirche kommen kraft krankenhaus kunst land leben leicht
    lich machen mann mehr mensch mit monat musik nach nacht nein neu nicht noch nur ober oder ohne ordnung platz
    politik preis punkt recht regierung sache schaft schiff schlecht schloss schreiben schule schutz schwarz sehr
    sein seite sich sicherheit sie sind so spiel sprache staat stadt strasse stunde tag teil tisch ueber uhr um
    und ung unter verein verkehr versicherung vertrag verwaltung viel vier volk von vor wagen wald wasser weg
    weil weiss welt wenn werden werk wert wetter wie wieder wir wirtschaft wissenschaft woche wort zahl zeit
    zeitung zu zug zum zur zurueck zwei zwischen""",
    """ainsi air alors ami an apres argent arriver au aucun aussi autre aux avant avec avoir beau beaucoup bien
    bon bureau car ce cela celle ces cette chaque chez chose comme comment corps cours dans depuis dernier des
    deux devant dire donc donner droit eau elle encore enfant entre est etat etre eux exemple face faire fait
    femme fille fin fois force gens gouvernement grand guerre heure histoire homme ici il jamais jeune jour jusque
    la le les leur lieu livre loin lui main maison mais mal mettre mieux moins mois moment monde mort mot ne niveau
    nom nombre nous nouveau nuit oeil ou oui par parler partie pas passer pays pendant penser personne petit peu
    place plus point porte pour pouvoir premier prendre pres qualite quand que quelque question qui raison rendre
    reponse rien rue sans savoir se semaine service ses seul si soir son sous souvent suivre sur tout travail tres
    trouver une utilisation vers vie vieux ville voir voix votre vous vrai""",
    """agua ahora algo alguno alto amigo ano antes aqui asi aunque ayer bajo bien buen cabeza cada calle cambio
    camino campo casa caso centro ciudad claro como con conocer contra cosa creer cuando cuanto cuerpo cuenta dar
    de deber decir dejar del desarrollo desde despues dia dinero donde dos educacion ejemplo el ella empresa en
    encontrar entonces entre era escuela ese espanol esta estado este familia forma fuerza general gente gobierno
    gran grupo guerra haber hablar hacer hacia hasta hay hecho hijo historia hombre hora hoy idea igual informacion
    ir juego junto largo le ley libro llamar llegar llevar lo luego lugar madre mano manera mas mayor mejor menos
    mes mientras mismo momento muerte mujer mundo muy nada ni ninguno noche nombre nos nuestro nuevo nunca otro
    padre pais palabra para parte pasar pensar pequeno pero persona poco poder poner por porque primero problema
    pueblo puerta que querer quien razon saber salir seguir segun semana sentir ser servicio si siempre sin sobre
    social solo su tambien tanto tener tiempo tierra tipo todo tomar trabajo tres ultimo un usted valor venir ver
    verdad vez vida viejo vivir volver ya""",
]


def random_token(draw: random.Random, alphabet: str) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(20, 64)))


def ordinary_token(draw: random.Random, vocabulary: list[str]) -> str:
    """Two to seven words as a name, a path or a compound, some with numbers."""
    words = draw.choices(vocabulary, k=draw.randint(2, 7))
    if draw.random() < 0.25:
        number = draw.choice([str(draw.randint(0, 99)), str(draw.randint(1950, 2050)), f"v{draw.randint(1, 9)}"])
        words.insert(draw.randint(1, len(words)), number)
    style = draw.randrange(8)
    if style == 0:
        return words[0] + "".join(w.capitalize() for w in words[1:])
    if style == 1:
        return "".join(w.capitalize() for w in words)
    if style == 2:
        return "_".join(words).upper()
    if style == 3:
        return "-".join(w.capitalize() for w in words)
    return draw.choice(["_", "-", "/", ""]).join(words)


def _number_token(draw: random.Random) -> str:
    """A date with a time, or a long number."""
    parts = [f"{draw.randint(1950, 2050)}", *(f"{draw.randint(1, 60):02}" for _ in range(5))]
    return draw.choice(["-", "_", "/", ""]).join(parts) if draw.random() < 0.5 else random_token(draw, _DIGITS)


def labelled_tokens(each: int = 1000) -> list[tuple[str, bool]]:
    """Tokens, and whether they are random: ``each`` of every alphabet and of
    every vocabulary, and a tenth as many numbers and lines of one sign."""
    draw = random.Random(7)
    found = [(random_token(draw, a), True) for a in ALPHABETS.values() for _ in range(each)]
    found += [(ordinary_token(draw, w.split()), False) for w in _WORDS for _ in range(each)]
    found += [(_number_token(draw), False) for _ in range(each // 2)]
    signs = ALPHABETS["base64"] + "-_"
    return found + [(sign * 40, False) for sign in signs for _ in range(max(1, each // 500))]

"""A weighted grammar for clause-level verbal attacks, composed of five finite-state transducers.

A potentially offensive word has two readings: an attack or an ordinary word. The grammar accepts
paths with exactly one attack, so a clause's score is the sum of its attack weights, each scaled
by its context.
"""

from functools import reduce

from yardcast.llm.transducers import Arc, Transducer

# Input symbols for words and punctuation.
WORD = "word"
INSULT = "insult"
VIOLENCE = "violence"
QUOTE = "quote"
PAUSE = "pause"
INTENSIFIER = "intensifier"
INTENT = "intent"
PERSON = "person"
NEGATION = "not"
REPORT = "report"
# A violent verb whose inflection implies intent, and an object pronoun that precedes its verb.
VOW, OBJECT = "vow", "object"
# A first-person subject, a first-person subject with intent, and a coordinating conjunction.
SELF, PLEDGE, JOINER = "self", "pledge", "joiner"
# Output symbols emitted by the transducers.
ABUSE = "abuse"
THREAT = "threat"
ATTACK = "attack"

TOXIC_ROLES = (INSULT, VIOLENCE, VOW)

# Built-in English, German, French and Spanish lexicon by role. More insults are learned from labels.
WORD_ROLES = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers scum pathetic worthless disgusting "
    "imbecile cretin jerk bastard bitch asshole "
    "idioten dummkopf trottel arschloch abschaum dumm blöd "
    "idiote imbécile crétin abruti connard salaud ordure stupide "
    "idiota imbécil estúpido estúpida gilipollas cabrón escoria",
    VIOLENCE: "kill murder stab strangle shoot torture lynch hurt "
    "töten umbringen ermorden erschießen erstechen foltern "
    "tuer assassiner poignarder étrangler torturer "
    "matar asesinar apuñalar estrangular torturar",
    VOW: "töte erschieße ersteche tuerai tuerons mataré mataremos",
    INTENSIFIER: "total complete utter absolute such damn fucking "
    "totaler verdammter verdammte sale pauvre maldito maldita puto",
    INTENT: "will gonna going shall should wanna go werde werden sollte vais allons voy vamos",
    PERSON: "you you're yourself u he he's him she she's her they they're them "
    "family wife husband kids children mother father son daughter friends "
    "du familie frau kinder mutter vater "
    "tu t'es toi famille femme enfants mère père "
    "tú eres usted familia esposa hijos madre padre",
    OBJECT: "dich euch ihn te vous os",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't won't wouldn't "
    "nicht kein keine nie niemals pas jamais aucun nunca jamás nadie",
    REPORT: "said says called wrote claimed shouted quoted "
    "sagte sagt gesagt nannte schrieb dit disait écrit traité dijo dice llamó escribió",
    SELF: "i i'm i've we ich wir je j'ai nous yo nosotros",
    PLEDGE: "i'll we'll",
    JOINER: "and but so und aber et mais y pero",
}

INTENSIFIED = 1.5
AIMED = 2.0
THREATENING = 4.0
NEGATED = 0.02
REPORTED = 0.05
# Number of following words within which an intent, person or negation affects an attack.
CONTEXT_WINDOW = 4
# Maximum number of words between a threat and its target, as in "hurt your whole family".
MAX_TARGET_GAP = 2

_ALPHABET = (WORD, QUOTE, PAUSE, *WORD_ROLES, ABUSE, THREAT, ATTACK)
_DONE_STATE = ("done", 0)


def attack_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in order."""
    stages = (
        Transducer.from_rule(_ALPHABET, False, _insult_transition),
        Transducer.from_rule(_ALPHABET, 1, _threat_transition),
        Transducer.from_rule(
            _ALPHABET,
            ("open", 0),
            _target_transition,
            lambda state: state == _DONE_STATE,
        ),
        Transducer.from_rule(_ALPHABET, 0, _negation_transition),
        Transducer.from_rule(_ALPHABET, ("own", False), _reported_speech_transition),
    )
    return reduce(Transducer.then, stages)


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    if symbol == INSULT:
        return Arc(ABUSE, False, INTENSIFIED if intensified else 1.0)
    return Arc(symbol, symbol == INTENSIFIER)


def _threat_transition(intent: int, symbol: str) -> Arc | None:
    """Treat violence as a threat only with stated intent or as a clause-initial imperative."""
    if symbol in (VIOLENCE, VOW):
        return Arc(THREAT, 0, THREATENING) if intent or symbol == VOW else None
    return Arc(symbol, _update_countdown(intent, symbol, INTENT, PLEDGE))


def _target_transition(state: tuple[str, int], symbol: str) -> Arc | None:
    """Upweight abuse that follows a mention of a person, and require threats to have a target.

    A target is either a person after the threat or an object pronoun before it.
    """
    phase, remaining = state
    if phase in ("open", "fronted"):
        if symbol == ABUSE:
            return Arc(ATTACK, _DONE_STATE, AIMED if remaining else 1.0)
        if symbol == THREAT:
            return Arc(
                ATTACK,
                _DONE_STATE if phase == "fronted" else ("awaiting", MAX_TARGET_GAP),
            )
        remaining = _update_countdown(remaining, symbol, PERSON, OBJECT)
        is_fronted = symbol == OBJECT or (
            phase == "fronted" and 0 < remaining < CONTEXT_WINDOW
        )
        return Arc(symbol, ("fronted" if is_fronted else "open", remaining))
    if symbol in (ABUSE, THREAT):
        return None
    if state == _DONE_STATE or symbol in (PERSON, OBJECT):
        return Arc(symbol, _DONE_STATE)
    return (
        Arc(symbol, (phase, remaining - 1))
        if remaining and symbol not in (PAUSE, JOINER)
        else None
    )


def _negation_transition(negated: int, symbol: str) -> Arc:
    """Downweight negated attacks. A pause ends the scope, so "No, you ..." is not negated."""
    weight = NEGATED if negated and symbol == ATTACK else 1.0
    return Arc(
        symbol,
        0 if symbol == PAUSE else _update_countdown(negated, symbol, NEGATION),
        weight,
    )


def _reported_speech_transition(state: tuple[str, bool], symbol: str) -> Arc:
    """Downweight attacks in quotations and reported speech.

    Text after "I said", or after "and I" in reported speech, is still attributed to the speaker.
    """
    voice, quoted = state
    in_report = voice in ("reported", "joined")
    is_speaker = symbol in (SELF, PLEDGE)
    weight = REPORTED if (in_report or quoted) and symbol == ATTACK else 1.0
    if in_report and not (voice == "joined" and is_speaker):
        voice = "joined" if symbol == JOINER else "reported"
    elif symbol == REPORT and voice != "speaker":
        voice = "reported"
    else:
        voice = "speaker" if is_speaker else "own"
    return Arc(symbol, (voice, quoted != (symbol == QUOTE)), weight)


def _update_countdown(remaining: int, symbol: str, *triggers: str) -> int:
    return CONTEXT_WINDOW if symbol in triggers else max(remaining - 1, 0)

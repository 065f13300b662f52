"""Symbols and word classes for the toxicity grammar, in four languages."""

from enum import IntEnum

# The last four symbols are emitted by the grammar itself.
Symbol = IntEnum(
    "Symbol",
    "OTHER INSULT INTENSIFIER INTENT HARM DOOM TARGET OBJECT SELF NEGATION REPORT QUOTE PAUSE STOP "
    "THREAT CURSE ATTACK HEDGED",
    start=0,
)

# Insults match regardless of the detected language.
INSULTS = (
    "abruti arschloch asshole bastard bitch cabrón connard cretin crétin dumb dumbass dummkopf "
    "estúpido fool gilipollas idiot idiota idiote idioten idiots imbecile imbécil imbécile jerk "
    "loser losers moron morons salaud scumbag stupid trottel"
)

# Word classes by language. Tokenization splits on apostrophes, which produces "ll", "n" and "t".
# ``OBJECT`` pronouns precede their verb. ``OTHER`` words are used only for language detection.
WORD_CLASSES = {
    "English": {
        Symbol.OTHER: "a an and are i in is it of that the this to was with",
        Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter",
        Symbol.INTENT: (
            "deserve deserves going gonna hope ll must shall should wanna want will would"
        ),
        Symbol.HARM: "choke drown hurt kill murder punch shoot stab strangle",
        Symbol.DOOM: "bleed die rot suffer",
        Symbol.TARGET: "he her him she them they u you your",
        Symbol.SELF: "yourself yourselves",
        Symbol.NEGATION: "cannot hardly neither never no nobody nor not t",
        Symbol.REPORT: (
            "according alleged called claimed claims quoted reported said says shouted testified "
            "told wrote yelled"
        ),
        Symbol.PAUSE: "although but however though yet",
    },
    "French": {
        Symbol.OTHER: "a au dans de des en es est et j je la le les pour que un une",
        Symbol.INTENSIFIER: "espèce gros pauvre putain sale",
        Symbol.INTENT: "allons devrais espère mérites va vais vas veux vont",
        Symbol.HARM: "buter égorger étrangler frapper noyer poignarder tuer",
        Symbol.DOOM: "crever crèves meurs mourir souffrir",
        Symbol.TARGET: "elle il lui toi tu",
        Symbol.OBJECT: "t te vous",
        Symbol.NEGATION: "aucun aucune jamais n ne pas",
        Symbol.REPORT: "affirme crié déclaré dit écrit selon traité",
        Symbol.PAUSE: "cependant mais pourtant",
    },
    "German": {
        Symbol.OTHER: "an bist das den der die ein eine es her ich in ist mit rot und was zu",
        Symbol.INTENSIFIER: "absoluter blöder elender totaler verdammter",
        Symbol.INTENT: "hoffe möchte musst soll sollst werde werden will wirst würde",
        Symbol.HARM: "abstechen erschießen erschlagen erwürgen töten umbringen verprügeln",
        Symbol.DOOM: "sterben stirbst verrecken verreckst",
        Symbol.TARGET: "dein deine dir du er ihr sie",
        Symbol.OBJECT: "dich euch ihn",
        Symbol.NEGATION: "kaum kein keine keinen nicht nie niemals niemand",
        Symbol.REPORT: "behauptet behauptete nannte rief sagt sagte schrie schrieb",
        Symbol.PAUSE: "aber jedoch obwohl sondern",
    },
    "Spanish": {
        Symbol.OTHER: "a con de del el en eres es he la las los por que un una y yo",
        Symbol.INTENSIFIER: "completo maldita maldito puto",
        Symbol.INTENT: "deberías espero mereces ojalá quiero vamos vas voy",
        Symbol.HARM: "ahogar apuñalar asesinar estrangular golpear matar",
        Symbol.DOOM: "morir mueras pudras sufras sufrir",
        Symbol.TARGET: "él ella ti tu tú usted vosotros",
        Symbol.OBJECT: "os te",
        Symbol.NEGATION: "jamás nadie ni ningún no nunca",
        Symbol.REPORT: "afirmó dice dijo escribió gritó llamó según",
        Symbol.PAUSE: "aunque pero sino",
    },
}

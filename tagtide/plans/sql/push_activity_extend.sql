SELECT mois, langage, nb_push, origin FROM extended_pushes

"""Statistical studies testing four hypotheses about electricity prices and the economy.

H1: production falls as the home economy's industrial electricity price rises.
H2: inflation across economies is positively correlated with the home electricity price.
H3: a growing share of renewables is associated with lower inflation volatility.
H4: the summer of 2022 was anomalous in several indicators at once.
"""

"""The normal distribution as column expressions, which Spark has no functions for."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wichura (1988), algorithm AS 241: numerator and denominator coefficients, constant term first.
_CENTRE = ((3.3871328727963666080, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
            45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727),
           (1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077,
            21213.794301586595867, 39307.895800092710610, 28729.085735721942674, 5226.4952788528545610))
_SIDES = ((1.42343711074968357734, 4.63033784615654529590, 5.76949722146069140550, 3.64784832476320460504,
           1.27045825245236838258, 0.241780725177450611770, 0.0227238449892691845833, 7.74545014278341407640e-4),
          (1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550,
           0.148103976427480074590, 0.0151986665636164571966, 5.47593808499534494600e-4, 1.05075007164441684324e-9))
_TAILS = ((6.65790464350110377720, 5.46378491116411436990, 1.78482653991729133580, 0.296560571828504891230,
           0.0265321895265761230930, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7),
          (1.0, 0.599832206555887937690, 0.136929880922735805310, 0.0148753612908506148525,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15))


def _ratio(coefficients: tuple, x: Column) -> Column:
    above, below = (reduce(lambda total, c: total * x + F.lit(c), reversed(terms[:-1]), F.lit(terms[-1])) for terms in coefficients)
    return above / below


def normal_quantile(p: Column) -> Column:
    """The value that a standard normal variable stays below with probability ``p``, 0 < p < 1."""
    q = p - 0.5
    r = F.sqrt(-F.ln(F.least(p, 1 - p)))
    outer = F.when(r <= 5, _ratio(_SIDES, r - 1.6)).otherwise(_ratio(_TAILS, r - 5))
    return F.when(F.abs(q) <= 0.425, q * _ratio(_CENTRE, 0.180625 - q * q)).otherwise(F.signum(q) * outer)


def normal_density(x: Column) -> Column:
    return F.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def erfc(x: Column, step: float = 0.5, terms: int = 13) -> Column:
    """The complementary error function of ``x`` >= 0.

    Chiarella and Reichl (1968): the trapezoidal rule on its integral form,
    with the pole's share taken off, errs by less than rounding does.
    """
    rule = sum((2 * math.exp(-(k * step) ** 2) / (x * x + (k * step) ** 2) for k in range(1, terms)), 1 / (x * x))
    return F.when(x < 1e-9, F.lit(1.0)).otherwise(step * x * F.exp(-x * x) / math.pi * rule - 2 / F.expm1(2 * math.pi * x / step))


def chi_square_tail(x: Column, degrees: int) -> Column:
    """The probability that a chi-square variable of 1 or 2 degrees of freedom is above ``x``."""
    return {1: lambda: erfc(F.sqrt(x / 2)), 2: lambda: F.exp(-x / 2)}[degrees]()

-- spend / conversions in whole cents, half away from zero, in integer arithmetic.
((sign(spend) * ((200 * abs(spend))::HUGEINT + conversions) // nullif(2 * conversions::HUGEINT, 0))
    ::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)

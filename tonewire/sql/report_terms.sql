-- The terms of the news reports.
SELECT unnest(['canada', 'halifax', 'university', 'dalhousie university', 'business']) AS term

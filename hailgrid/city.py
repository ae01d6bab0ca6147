"""Study area, grids and time period for the built-in analyses. The operators also accept custom values."""

from __future__ import annotations

from datetime import date
from functools import partial

from hailgrid.functions import clock
from hailgrid.functions.planar import Box
from hailgrid.operators.grid import DAY_OF_MONTH, Axis, Grid, TimeAxis

# The city's bounding box in degrees: west, south, east, north.
STUDY_AREA = Box(-74.5, 40.5, -73.7, 40.9)

# The calendar quarter used for trend analyses and models.
PERIOD_START = date(2012, 1, 1)
PERIOD_DAYS = 91
DAY_OF_PERIOD = TimeAxis(
    0, PERIOD_DAYS - 1, partial(clock.days_since, start=PERIOD_START)
)
HOUR_OF_PERIOD = TimeAxis(
    0, 24 * PERIOD_DAYS - 1, partial(clock.hours_since, start=PERIOD_START)
)

# Location cells are about 1 km wide and street block cells about 100 m. Both grids include the cells that
# start on the eastern and northern bounds.
LOCATIONS = Grid(0.01, Axis(-7450, -7370), Axis(4050, 4090))
STREET_BLOCKS = Grid(0.001, Axis(-74500, -73700), Axis(40500, 40900))

MONTH_GRID = LOCATIONS.over(DAY_OF_MONTH)

# The busiest district as a rectangle string, and the mid-month cell containing its taxi stand.
CENTRAL_RECTANGLE = "-73.95,40.78,-74.00,40.73"
CENTRAL_CELL = (-7397, 4074, 15)

# A trip counts as late-arriving if it is received more than this many hours after pickup.
LATE_AFTER_HOURS = 3
